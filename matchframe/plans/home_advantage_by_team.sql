-- Home and away win rates per team and their gap.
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
)
SELECT team, home_matches, away_matches, home_win_rate, away_win_rate,
       home_win_rate - away_win_rate AS gap
FROM (SELECT team, count(*) FILTER (WHERE is_home) AS home_matches,
             count(*) FILTER (WHERE NOT is_home) AS away_matches,
             avg(CAST(won AS DOUBLE)) FILTER (WHERE is_home) AS home_win_rate,
             avg(CAST(won AS DOUBLE)) FILTER (WHERE NOT is_home) AS away_win_rate
      FROM team_rows GROUP BY team)
