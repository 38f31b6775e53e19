-- Share of chases won from every state at the end of an over.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
targets AS (
    SELECT match_id, 1 + sum(runs) AS target FROM balls WHERE innings_id = 1 GROUP BY match_id
), ends AS (
    SELECT DISTINCT match_id, over, batting_team FROM balls WHERE innings_id = 2
), states AS (
    SELECT e.match_id, e.over, e.batting_team, count(b.wicket_id) AS wickets_lost,
           any_value(target) - sum(b.runs) AS needed
    FROM ends e JOIN targets USING (match_id)
    JOIN balls b ON b.match_id = e.match_id AND b.innings_id = 2 AND b.over <= e.over
    GROUP BY ALL
)
SELECT over, wickets_lost, CAST(10 * floor(needed / 10) AS BIGINT) AS needed_band,
       count(*) AS chases, count(*) FILTER (winner = batting_team) AS won,
       count(*) FILTER (winner = batting_team) / count(*) AS win_share
FROM states JOIN match_summary ON id = match_id
WHERE winner IS NOT NULL AND needed > 0 AND wickets_lost < 10 AND over < 20
GROUP BY over, wickets_lost, needed_band
