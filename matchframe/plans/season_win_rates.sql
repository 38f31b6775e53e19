-- Win rate per league, season and team, ranked within the season.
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
SELECT league, season, team, matches, decided, wins, win_rate,
       CASE WHEN win_rate IS NOT NULL THEN CAST(rank() OVER (PARTITION BY league, season
            ORDER BY win_rate DESC NULLS LAST) AS INTEGER) END AS rank
FROM (SELECT league, season, team, count(*) AS matches, count(won) AS decided,
             count(*) FILTER (WHERE won) AS wins,
             CASE WHEN count(won) > 0 THEN count(*) FILTER (WHERE won) / count(won) END AS win_rate
      FROM team_rows GROUP BY league, season, team)
