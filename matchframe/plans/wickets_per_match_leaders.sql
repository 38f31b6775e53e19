-- Wickets, matches and wickets per match per bowler, by season and over all seasons, ranked.
WITH rows AS (
    SELECT DISTINCT * FROM bowling_scorecard WHERE season IS NOT NULL
),
scoped AS (
    SELECT 'season' AS scope, season, bowler_id, min(trim(name)) AS name,
           CAST(sum(wickets) AS BIGINT) AS wickets, count(DISTINCT match_id) AS matches
    FROM rows GROUP BY season, bowler_id
    UNION ALL
    SELECT 'all' AS scope, CAST(NULL AS INTEGER) AS season, bowler_id, min(trim(name)) AS name,
           CAST(sum(wickets) AS BIGINT) AS wickets, count(DISTINCT match_id) AS matches
    FROM rows GROUP BY bowler_id
)
SELECT scope, season, bowler_id, name, wickets, matches,
       wickets / matches AS wickets_per_match,
       CASE WHEN wickets IS NOT NULL THEN CAST(1 + (
           SELECT count(*) FROM scoped o
           WHERE o.scope = s.scope AND o.season IS NOT DISTINCT FROM s.season
             AND o.wickets > s.wickets) AS INTEGER) END AS rank
FROM scoped s
