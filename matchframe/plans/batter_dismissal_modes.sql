WITH wickets AS (
    SELECT DISTINCT match_id, innings_id, comment_id,
           CAST(split_part(wicket_id, '.', 1) AS BIGINT) AS batter_id
    FROM ball_by_ball WHERE wicket_id IS NOT NULL
), kinds AS (
    SELECT match_id, innings_id, comment_id, max(nullif(lower(trim(kind)), '')) AS kind
    FROM dismissals GROUP BY ALL
), modes AS (
    SELECT batter_id, coalesce(kind, 'unknown') AS kind, count(*) AS dismissals
    FROM wickets LEFT JOIN kinds USING (match_id, innings_id, comment_id) GROUP BY ALL
)
SELECT batter_id, kind, dismissals,
       dismissals / sum(dismissals) OVER (PARTITION BY batter_id) AS share
FROM modes
