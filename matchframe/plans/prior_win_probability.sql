-- Smoothed win probability of each team before each match.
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
SELECT match_id, team, prior_wins, prior_decided,
       (prior_wins + 1) / (prior_decided + 2) AS win_probability
FROM (SELECT match_id, team,
             CAST(coalesce(sum(CASE WHEN won THEN 1 ELSE 0 END) OVER w, 0) AS BIGINT) AS prior_wins,
             CAST(coalesce(sum(CASE WHEN won IS NOT NULL THEN 1 ELSE 0 END) OVER w, 0) AS BIGINT)
                 AS prior_decided
      FROM team_rows
      WINDOW w AS (PARTITION BY team ORDER BY start_date, match_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
