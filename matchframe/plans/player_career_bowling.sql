-- Career bowling figures per bowler from the scorecards; rows without a season count.
WITH rows AS (
    SELECT DISTINCT * FROM bowling_scorecard
),
figures AS (
    SELECT bowler_id, count(*) AS innings,
           CAST(sum(6 * floor(overs) + round(10 * (overs - floor(overs)))) AS BIGINT) AS balls,
           CAST(sum(conceded) AS BIGINT) AS conceded,
           CAST(sum(wickets) AS BIGINT) AS wickets,
           max(wickets) AS best_wickets
    FROM rows GROUP BY bowler_id
)
SELECT f.bowler_id, f.innings, f.balls, f.conceded, f.wickets,
       CASE WHEN f.balls > 0 THEN 6.0 * f.conceded / f.balls END AS economy,
       CASE WHEN f.wickets > 0 THEN f.conceded / f.wickets END AS average,
       CAST(f.best_wickets AS INTEGER) AS best_wickets,
       CAST((SELECT min(r.conceded) FROM rows r
             WHERE r.bowler_id = f.bowler_id AND r.wickets = f.best_wickets) AS INTEGER)
           AS best_conceded
FROM figures f
