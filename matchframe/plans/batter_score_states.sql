-- Distinct (batter, running score) of season 2023 per batter slot.
WITH balls AS (
    SELECT TRY_CAST(trunc(TRY_CAST(trim(season) AS DECIMAL(38,10))) AS INTEGER) AS season, batsman1_name, batsman1_runs, batsman2_name, batsman2_runs
    FROM ball_by_ball
)
SELECT DISTINCT season, 1 AS slot, batsman1_name AS batter_name, batsman1_runs AS runs
FROM balls WHERE season = 2023
UNION
SELECT DISTINCT season, 2 AS slot, batsman2_name AS batter_name, batsman2_runs AS runs
FROM balls WHERE season = 2023
