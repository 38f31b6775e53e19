-- Per batter, Pearson correlation of innings runs with the side winning.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
card AS (
    SELECT m.season, m.league, c.match_id, c.innings_id, c.batting_team, c.batter_id,
           c.batter_name, c.peak_runs AS runs, c.peak_balls AS balls, c.fours, c.sixes
    FROM (SELECT match_id, innings_id, batsman1_id AS batter_id,
                 min(batting_team) AS batting_team, min(batsman1_name) AS batter_name,
                 max(batsman1_runs) AS peak_runs, max(batsman1_balls) AS peak_balls,
                 count(*) FILTER (WHERE isBoundary = 'True' AND runs IN (4, 5)) AS fours,
                 count(*) FILTER (WHERE isBoundary = 'True' AND runs IN (6, 7)) AS sixes
          FROM balls GROUP BY match_id, innings_id, batsman1_id) c
    LEFT JOIN match_summary m ON m.id = c.match_id
),
team_rows AS (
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
SELECT batter_id, count(*) AS innings, avg(c.runs) AS mean_runs, avg(CAST(t.won AS DOUBLE)) AS win_share,
       CASE WHEN count(*) >= 2 AND var_pop(c.runs) > 0 AND var_pop(CAST(t.won AS INTEGER)) > 0
            THEN corr(c.runs, CAST(t.won AS INTEGER)) END AS r
FROM card c JOIN team_rows t ON t.match_id = c.match_id AND t.team = c.batting_team
WHERE t.won IS NOT NULL
GROUP BY batter_id
