-- Each season's best strike rates among batters with ten balls or more.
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
season_totals AS (
    SELECT season, batter_id, min(batter_name) AS batter_name, CAST(sum(runs) AS BIGINT) AS runs,
           CAST(sum(balls) AS BIGINT) AS balls
    FROM card WHERE season IS NOT NULL GROUP BY season, batter_id
)
, rated AS (
    SELECT *, 100 * CAST(runs AS DOUBLE) / balls AS strike_rate FROM season_totals WHERE balls >= 10
)
SELECT season, batter_id, batter_name, runs, balls, strike_rate FROM rated t
WHERE strike_rate = (SELECT max(strike_rate) FROM rated s WHERE s.season = t.season)
