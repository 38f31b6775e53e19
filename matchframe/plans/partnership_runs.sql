-- Runs and legal balls of every partnership, numbered by the wicket that ended it.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT match_id, innings_id, partnership, CAST(sum(runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE NOT coalesce(isWide = 'True', false) AND NOT coalesce(isNoball = 'True', false)) AS legal_balls,
       arg_max(wicket_id IS NOT NULL, comment_id) AS ended_by_wicket
FROM (SELECT *, CAST(1 + coalesce(sum(CASE WHEN wicket_id IS NOT NULL THEN 1 ELSE 0 END) OVER (
                   PARTITION BY match_id, innings_id ORDER BY comment_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS partnership
      FROM balls)
GROUP BY match_id, innings_id, partnership
