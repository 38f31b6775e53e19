-- Distinct striker and non-striker pairs with their running scores in season 2023.
SELECT season, batsman1_name, batsman1_runs, batsman2_name, batsman2_runs,
       max(batsman1_runs) AS max_batsman1_runs, max(batsman2_runs) AS max_batsman2_runs
FROM (SELECT TRY_CAST(trunc(TRY_CAST(trim(season) AS DECIMAL(38,10))) AS INTEGER) AS season, batsman1_name, batsman1_runs, batsman2_name, batsman2_runs
      FROM ball_by_ball)
WHERE season = 2023
GROUP BY season, batsman1_name, batsman1_runs, batsman2_name, batsman2_runs
