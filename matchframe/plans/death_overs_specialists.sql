-- Bowling in overs 16-20 per season, ranked by economy among bowlers with 30 legal balls.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball WHERE over BETWEEN 16 AND 20),
totals AS (
    SELECT m.season, b.bowler1_id AS bowler_id,
           count(*) FILTER (WHERE NOT coalesce(b.isWide = 'True', false)
                            AND NOT coalesce(b.isNoball = 'True', false)) AS legal_balls,
           CAST(sum(b.runs) AS BIGINT) AS conceded, count(b.wicket_id) AS wickets
    FROM balls b JOIN match_summary m ON m.id = b.match_id
    WHERE m.season IS NOT NULL
    GROUP BY m.season, b.bowler1_id
),
rated AS (SELECT *, 6 * CAST(conceded AS DOUBLE) / legal_balls AS economy FROM totals
          WHERE legal_balls >= 30)
SELECT season, bowler_id, legal_balls, conceded, wickets, economy,
       CAST(rank() OVER (PARTITION BY season ORDER BY economy) AS INTEGER) AS rank
FROM rated
