-- Holders of five honours per league season, ties kept.
WITH credits AS (
    SELECT id AS match_id, 'champion' AS honour, winner AS holder, 1 AS value
    FROM match_summary WHERE stage = 'final'
    UNION ALL
    SELECT match_id, 'most_runs', CAST(batsman1_id AS VARCHAR), max(batsman1_runs)
    FROM ball_by_ball GROUP BY match_id, innings_id, batsman1_id
    UNION ALL
    SELECT match_id, 'most_wickets', CAST(bowler_id AS VARCHAR), wickets
    FROM (SELECT DISTINCT match_id, innings_id, bowler_id, wickets FROM bowling_scorecard)
    UNION ALL
    SELECT match_id, 'most_catches', CAST(fielder_id AS VARCHAR), 1
    FROM (SELECT DISTINCT * FROM dismissals) WHERE lower(trim(kind)) = 'caught'
    UNION ALL
    SELECT match_id, 'most_awards', CAST(player_id AS VARCHAR), 1
    FROM (SELECT DISTINCT match_id, player_id FROM team_sheets WHERE is_player_of_match)
), totals AS (
    SELECT league, season, honour, holder, CAST(sum(value) AS BIGINT) AS value
    FROM credits JOIN match_summary ON id = match_id WHERE holder IS NOT NULL GROUP BY ALL
)
SELECT * FROM totals WHERE value > 0
QUALIFY rank() OVER (PARTITION BY league, season, honour ORDER BY value DESC) = 1
