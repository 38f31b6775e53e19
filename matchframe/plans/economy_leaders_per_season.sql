-- Each season's most economical bowlers with at least 60 legal balls, ties kept.
WITH rows AS (SELECT DISTINCT * FROM bowling_scorecard WHERE season IS NOT NULL),
totals AS (
    SELECT season, bowler_id, min(trim(name)) AS name,
           CAST(sum(6 * floor(overs) + round(10 * (overs - floor(overs)))) AS BIGINT) AS balls,
           CAST(sum(conceded) AS BIGINT) AS conceded
    FROM rows GROUP BY season, bowler_id
),
rated AS (SELECT *, 6 * CAST(conceded AS DOUBLE) / balls AS economy FROM totals WHERE balls >= 60)
SELECT season, bowler_id, name, balls, conceded, economy FROM rated r
WHERE economy = (SELECT min(economy) FROM rated s WHERE s.season = r.season)
