-- Every ball with its match, the score before it, the target and how a wicket fell.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
kinds AS (SELECT DISTINCT match_id, innings_id, comment_id, nullif(lower(trim(kind)), '') AS kind, fielder_id
          FROM dismissals),
firsts AS (SELECT match_id, 1 + sum(runs) AS target FROM balls WHERE innings_id = 1 GROUP BY match_id)
SELECT b.match_id, b.innings_id, b.comment_id, m.league, m.season, m.stage, m.winner, b.over, b.batting_team,
       CASE b.batting_team WHEN b.home_team THEN b.away_team WHEN b.away_team THEN b.home_team END AS bowling_team,
       batsman1_id AS batter_id, bowler1_id AS bowler_id, runs,
       NOT coalesce(isWide = 'True' OR isNoball = 'True', false) AS legal, wicket_id IS NOT NULL AS wicket,
       k.kind, k.fielder_id, CAST(coalesce(sum(runs) OVER earlier, 0) AS BIGINT) AS runs_before,
       count(wicket_id) OVER earlier AS wickets_before,
       count(*) FILTER (NOT coalesce(isWide = 'True' OR isNoball = 'True', false)) OVER earlier AS legal_before,
       CASE WHEN b.innings_id = 2 THEN CAST(target AS BIGINT) END AS target
FROM balls b LEFT JOIN match_summary m ON m.id = b.match_id LEFT JOIN firsts f ON f.match_id = b.match_id
LEFT JOIN kinds k ON k.match_id = b.match_id AND k.innings_id = b.innings_id
                     AND k.comment_id = b.comment_id AND wicket_id IS NOT NULL
WINDOW earlier AS (PARTITION BY b.match_id, b.innings_id ORDER BY b.comment_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
