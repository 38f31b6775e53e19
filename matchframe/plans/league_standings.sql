-- League table per league, season and team.
WITH team_rows AS (
    SELECT id AS match_id, season, league, stage,
           try_strptime(start_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_date,
           home_team AS team, away_team AS opponent, true AS is_home,
           CASE WHEN winner IS NOT NULL THEN home_team = winner END AS won,
           home_runs AS runs_for, CAST(6 * floor(home_overs) + round(10 * (home_overs - floor(home_overs))) AS INTEGER) AS balls_for,
           away_runs AS runs_against, CAST(6 * floor(away_overs) + round(10 * (away_overs - floor(away_overs))) AS INTEGER) AS balls_against
    FROM match_summary WHERE home_team IS NOT NULL
    UNION ALL
    SELECT id AS match_id, season, league, stage,
           try_strptime(start_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_date,
           away_team AS team, home_team AS opponent, false AS is_home,
           CASE WHEN winner IS NOT NULL THEN away_team = winner END AS won,
           away_runs AS runs_for, CAST(6 * floor(away_overs) + round(10 * (away_overs - floor(away_overs))) AS INTEGER) AS balls_for,
           home_runs AS runs_against, CAST(6 * floor(home_overs) + round(10 * (home_overs - floor(home_overs))) AS INTEGER) AS balls_against
    FROM match_summary WHERE away_team IS NOT NULL
),
totals AS (
    SELECT league, season, team, count(*) AS played,
           count(*) FILTER (WHERE won) AS won, count(*) FILTER (WHERE NOT won) AS lost,
           count(*) FILTER (WHERE won IS NULL) AS no_result,
           sum(runs_for) FILTER (WHERE complete) AS rf, sum(balls_for) FILTER (WHERE complete) AS bf,
           sum(runs_against) FILTER (WHERE complete) AS ra,
           sum(balls_against) FILTER (WHERE complete) AS ba
    FROM (SELECT *, runs_for IS NOT NULL AND balls_for IS NOT NULL AND runs_against IS NOT NULL
                    AND balls_against IS NOT NULL AS complete
          FROM team_rows WHERE stage = 'league')
    GROUP BY league, season, team
),
rated AS (
    SELECT league, season, team, played, won, lost, no_result, 2 * won + no_result AS points,
           CASE WHEN bf <> 0 THEN 6.0 * rf / bf END AS run_rate_for,
           CASE WHEN ba <> 0 THEN 6.0 * ra / ba END AS run_rate_against
    FROM totals
),
standings AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY league, season
               ORDER BY points DESC, net_run_rate DESC NULLS LAST, team ASC) AS INTEGER) AS position
    FROM (SELECT *, run_rate_for - run_rate_against AS net_run_rate FROM rated)
)
SELECT league, season, team, played, won, lost, no_result, points, run_rate_for,
       run_rate_against, net_run_rate, position FROM standings
