-- Rows checked and failed by every rule that ties the five feeds together.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
keys AS (
    SELECT 'ball_by_ball' AS table_name, match_id, [innings_id, comment_id]::BIGINT[] AS rest FROM ball_by_ball
    UNION ALL SELECT 'dismissals', match_id, [innings_id, comment_id] FROM dismissals
    UNION ALL SELECT 'bowling_scorecard', match_id, [innings_id, bowler_id] FROM bowling_scorecard
    UNION ALL SELECT 'team_sheets', match_id, [player_id] FROM team_sheets
), playing AS (SELECT DISTINCT match_id, player_id FROM team_sheets WHERE is_playing),
figures AS (
    SELECT match_id, innings_id, bowler1_id AS bowler_id, sum(runs) AS by_ball, count(wicket_id) AS taken
    FROM balls GROUP BY ALL
), cards AS (SELECT DISTINCT match_id, innings_id, bowler_id, conceded, wickets FROM bowling_scorecard),
records AS (SELECT DISTINCT match_id, innings_id, comment_id FROM dismissals),
wickets AS (SELECT match_id, innings_id, comment_id FROM balls WHERE wicket_id IS NOT NULL)
SELECT table_name, 'repeated_row' AS rule, count(*) AS checked,
       count(*) - count(DISTINCT (match_id, rest)) AS failed FROM keys GROUP BY table_name
UNION ALL
SELECT table_name, 'unknown_match', count(*), count(*) FILTER (match_id NOT IN (SELECT id FROM match_summary))
FROM (SELECT DISTINCT * FROM keys) GROUP BY table_name
UNION ALL
SELECT 'ball_by_ball', 'player_not_playing', count(*), count(*) FILTER (a.player_id IS NULL OR b.player_id IS NULL)
FROM balls LEFT JOIN playing a ON a.match_id = balls.match_id AND a.player_id = batsman1_id
LEFT JOIN playing b ON b.match_id = balls.match_id AND b.player_id = bowler1_id
UNION ALL
SELECT 'ball_by_ball', 'wicket_without_record', count(*), count(*) FILTER (r.match_id IS NULL)
FROM wickets w LEFT JOIN records r USING (match_id, innings_id, comment_id)
UNION ALL
SELECT 'dismissals', 'record_without_wicket', count(*), count(*) FILTER (w.match_id IS NULL)
FROM records r LEFT JOIN wickets w USING (match_id, innings_id, comment_id)
UNION ALL
SELECT 'bowling_scorecard', 'figures_differ', count(*),
       count(*) FILTER (by_ball IS NULL OR by_ball <> conceded OR coalesce(wickets <> taken, false))
FROM cards LEFT JOIN figures USING (match_id, innings_id, bowler_id)
