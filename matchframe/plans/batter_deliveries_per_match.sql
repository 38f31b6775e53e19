-- Striker balls with a run counter per season, match name and batter, for one name fragment
-- and one season.
WITH balls AS (
    SELECT DISTINCT * REPLACE (TRY_CAST(trunc(TRY_CAST(trim(season) AS DECIMAL(38,10))) AS INTEGER) AS season) FROM ball_by_ball
)
SELECT season, match_name, batsman1_name, count(batsman1_runs) AS batsman1_runs_count
FROM balls
WHERE season IS NOT NULL AND contains(batsman1_name, 'Vantermoor')
  AND contains(CAST(season AS VARCHAR), '2023')
GROUP BY season, match_name, batsman1_name
