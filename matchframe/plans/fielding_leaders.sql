WITH fielded AS (
    SELECT DISTINCT match_id, innings_id, comment_id, lower(trim(kind)) AS kind, fielder_id
    FROM dismissals
    WHERE fielder_id IS NOT NULL AND lower(trim(kind)) IN ('caught', 'stumped', 'run out')
), totals AS (
    SELECT season, fielder_id, count(*) FILTER (kind = 'caught') AS catches,
           count(*) FILTER (kind = 'stumped') AS stumpings,
           count(*) FILTER (kind = 'run out') AS run_outs, count(*) AS total
    FROM fielded JOIN match_summary ON id = match_id GROUP BY ALL
), played AS (
    SELECT season, player_id AS fielder_id, count(DISTINCT match_id) AS matches
    FROM team_sheets JOIN match_summary ON id = match_id WHERE is_playing GROUP BY ALL
)
SELECT season, fielder_id, catches, stumpings, run_outs, total, coalesce(matches, 0) AS matches,
       total / nullif(matches, 0) AS total_per_match,
       rank() OVER (PARTITION BY season ORDER BY total DESC) AS rank
FROM totals LEFT JOIN played USING (season, fielder_id)
