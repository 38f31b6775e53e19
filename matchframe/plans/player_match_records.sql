-- Batting, bowling and fielding of every player named for a match.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
batting AS (
    SELECT match_id, player_id, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls) AS BIGINT) AS balls
    FROM (SELECT match_id, innings_id, batsman1_id AS player_id, max(batsman1_runs) AS runs,
                 max(batsman1_balls) AS balls FROM balls GROUP BY ALL) GROUP BY ALL
), bowling AS (
    SELECT match_id, bowler1_id AS player_id, CAST(sum(runs) AS BIGINT) AS conceded, count(wicket_id) AS wickets,
           count(*) FILTER (NOT coalesce(isWide = 'True' OR isNoball = 'True', false)) AS legal_balls
    FROM balls GROUP BY ALL
), outs AS (
    SELECT DISTINCT match_id, CAST(CAST(wicket_id AS DECIMAL(38, 4)) AS BIGINT) AS player_id
    FROM balls WHERE wicket_id IS NOT NULL
), fielding AS (
    SELECT match_id, fielder_id AS player_id, count(*) FILTER (lower(trim(kind)) = 'caught') AS catches,
           count(*) FILTER (lower(trim(kind)) = 'stumped') AS stumpings,
           count(*) FILTER (lower(trim(kind)) = 'run out') AS run_outs
    FROM (SELECT DISTINCT * FROM dismissals) GROUP BY ALL
)
SELECT s.match_id, s.player_id, season, team, is_playing, is_captain, is_player_of_match,
       winner = team AS team_won, runs, balls, o.player_id IS NOT NULL AS dismissed, legal_balls, conceded,
       wickets, coalesce(catches, 0) AS catches, coalesce(stumpings, 0) AS stumpings,
       coalesce(run_outs, 0) AS run_outs
FROM (SELECT DISTINCT * FROM team_sheets) s LEFT JOIN match_summary m ON m.id = s.match_id
LEFT JOIN batting USING (match_id, player_id) LEFT JOIN bowling USING (match_id, player_id)
LEFT JOIN outs o USING (match_id, player_id) LEFT JOIN fielding USING (match_id, player_id)
