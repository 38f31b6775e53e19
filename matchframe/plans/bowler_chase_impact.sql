-- Chance of winning the chase that each bowler's overs took from the batting side.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
targets AS (
    SELECT match_id, 1 + sum(runs) AS target FROM balls WHERE innings_id = 1 GROUP BY match_id
), ends AS (
    SELECT match_id, over, min(batting_team) AS batting_team, arg_min(bowler1_id, comment_id) AS bowler_id
    FROM balls WHERE innings_id = 2 GROUP BY match_id, over
), states AS (
    SELECT e.match_id, e.over, e.bowler_id, coalesce(any_value(winner) = any_value(e.batting_team), false) AS won,
           count(b.wicket_id) AS lost, any_value(target) - sum(b.runs) AS needed
    FROM ends e JOIN targets USING (match_id) JOIN match_summary m ON m.id = e.match_id
    JOIN balls b ON b.match_id = e.match_id AND b.innings_id = 2 AND b.over <= e.over
    WHERE winner IS NOT NULL GROUP BY ALL
), chances AS (
    SELECT *, CASE WHEN needed > 0 AND lost < 10 AND over < 20
                   THEN avg(won::INT) OVER (PARTITION BY over, lost, floor(needed / 10),
                                                         needed > 0 AND lost < 10 AND over < 20)
                   ELSE won::INT END AS chance
    FROM states
), changes AS (
    SELECT bowler_id, coalesce(lag(chance) OVER (PARTITION BY match_id ORDER BY over),
                               (SELECT avg(won) FROM (SELECT max(won::INT) AS won FROM states GROUP BY match_id)))
                      - chance AS saved
    FROM chances
)
SELECT bowler_id, count(*) AS overs, sum(saved) AS chance_saved, sum(saved) / count(*) AS saved_per_over
FROM changes GROUP BY bowler_id
