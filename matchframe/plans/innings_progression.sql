-- Runs and wickets per over with running totals.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT match_id, innings_id, over, over_runs, over_wickets,
       CAST(sum(over_runs) OVER w AS BIGINT) AS cumulative_runs,
       CAST(sum(over_wickets) OVER w AS BIGINT) AS cumulative_wickets
FROM (SELECT match_id, innings_id, over, CAST(sum(runs) AS BIGINT) AS over_runs,
             count(wicket_id) AS over_wickets
      FROM balls GROUP BY match_id, innings_id, over)
WINDOW w AS (PARTITION BY match_id, innings_id ORDER BY over
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
