-- Each side's runs and wickets in the match table against its balls.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball)
, sides AS (
    SELECT id AS match_id, home_team AS team, home_runs AS summary_runs,
           home_wickets AS summary_wickets FROM match_summary
    UNION ALL
    SELECT id, away_team, away_runs, away_wickets FROM match_summary
),
totals AS (
    SELECT match_id, batting_team AS team, CAST(sum(runs) AS BIGINT) AS ball_runs,
           count(wicket_id) AS ball_wickets
    FROM balls GROUP BY match_id, batting_team
)
SELECT s.match_id, s.team, s.summary_runs, coalesce(t.ball_runs, 0) AS ball_runs,
       s.summary_wickets, coalesce(t.ball_wickets, 0) AS ball_wickets,
       coalesce(s.summary_runs = coalesce(t.ball_runs, 0)
                AND s.summary_wickets = coalesce(t.ball_wickets, 0), false) AS agrees
FROM sides s LEFT JOIN totals t ON t.match_id = s.match_id AND t.team = s.team
WHERE s.team IS NOT NULL AND s.summary_runs IS NOT NULL
