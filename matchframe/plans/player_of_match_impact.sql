-- Awards per player with runs and side win rate in award matches where they batted.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
card AS (
    SELECT m.season, m.league, c.match_id, c.innings_id, c.batting_team, c.batter_id,
           c.batter_name, c.peak_runs AS runs, c.peak_balls AS balls, c.fours, c.sixes
    FROM (SELECT match_id, innings_id, batsman1_id AS batter_id,
                 min(batting_team) AS batting_team, min(batsman1_name) AS batter_name,
                 max(batsman1_runs) AS peak_runs, max(batsman1_balls) AS peak_balls,
                 count(*) FILTER (WHERE isBoundary = 'True' AND runs IN (4, 5)) AS fours,
                 count(*) FILTER (WHERE isBoundary = 'True' AND runs IN (6, 7)) AS sixes
          FROM balls GROUP BY match_id, innings_id, batsman1_id) c
    LEFT JOIN match_summary m ON m.id = c.match_id
)
, awards AS (SELECT id AS match_id, pom, winner FROM match_summary WHERE pom IS NOT NULL),
batted AS (
    SELECT a.match_id, a.pom, a.winner, sum(c.runs) AS runs,
           bool_or(coalesce(c.batting_team = a.winner, false)) AS side_won
    FROM awards a JOIN card c ON c.match_id = a.match_id AND c.batter_name = a.pom
    GROUP BY a.match_id, a.pom, a.winner
)
SELECT a.pom AS player_of_match, count(*) AS awards,
       (SELECT count(*) FROM batted b WHERE b.pom = a.pom) AS batted,
       (SELECT avg(runs) FROM batted b WHERE b.pom = a.pom) AS mean_runs,
       (SELECT avg(CAST(side_won AS DOUBLE)) FROM batted b WHERE b.pom = a.pom AND b.winner IS NOT NULL)
           AS team_win_rate
FROM awards a GROUP BY a.pom
