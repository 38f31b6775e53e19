-- Distinct striker and non-striker names per season.
SELECT season, count(DISTINCT batsman1_name) AS batsman1_name_count,
       count(DISTINCT batsman2_name) AS batsman2_name_count
FROM (SELECT TRY_CAST(trunc(TRY_CAST(trim(season) AS DECIMAL(38,10))) AS INTEGER) AS season, batsman1_name, batsman2_name FROM ball_by_ball)
WHERE season IS NOT NULL
GROUP BY season
