-- Wides, no-balls and balls bowled per season and bowling team.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT m.season,
       CASE WHEN b.batting_team = b.home_team THEN b.away_team
            WHEN b.batting_team = b.away_team THEN b.home_team END AS bowling_team,
       count(*) FILTER (WHERE b.isWide = 'True') AS wides,
       count(*) FILTER (WHERE b.isNoball = 'True') AS noballs, count(*) AS balls
FROM balls b LEFT JOIN match_summary m ON m.id = b.match_id
GROUP BY ALL
