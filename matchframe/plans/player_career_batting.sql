-- Career batting record per batter.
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
)
, outs AS (
    SELECT DISTINCT match_id, innings_id, TRY_CAST(trunc(TRY_CAST(trim(wicket_id) AS DECIMAL(38,10))) AS BIGINT) AS batter_id FROM balls WHERE wicket_id IS NOT NULL
),
flagged AS (
    SELECT c.*, o.batter_id IS NOT NULL AS out
    FROM card c LEFT JOIN outs o
      ON o.match_id = c.match_id AND o.innings_id = c.innings_id AND o.batter_id = c.batter_id
)
SELECT batter_id, count(*) AS innings, count(*) - count(*) FILTER (WHERE out) AS not_outs,
       CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls) AS BIGINT) AS balls,
       max(runs) AS highest,
       CASE WHEN count(*) FILTER (WHERE out) > 0
            THEN sum(runs) / count(*) FILTER (WHERE out) END AS average,
       CASE WHEN sum(balls) <> 0 THEN 100.0 * sum(runs) / sum(balls) END AS strike_rate,
       count(*) FILTER (WHERE runs BETWEEN 50 AND 99) AS fifties,
       count(*) FILTER (WHERE runs >= 100) AS hundreds,
       CAST(sum(fours) AS BIGINT) AS fours, CAST(sum(sixes) AS BIGINT) AS sixes
FROM flagged GROUP BY batter_id
