-- One row per player id with latest names and career counts.
WITH sheets AS (
    SELECT DISTINCT s.*, m.season FROM team_sheets s JOIN match_summary m ON m.id = s.match_id
), players AS (
    SELECT player_id, arg_max(short_name, (season, match_id)) AS short_name,
           arg_max(full_name, (season, match_id)) AS full_name, min(season) AS first_season,
           max(season) AS last_season, count(DISTINCT team) AS teams, count(*) AS matches_named,
           count(*) FILTER (is_playing) AS matches_played,
           count(*) FILTER (is_captain) AS matches_captained,
           count(*) FILTER (is_player_of_match) AS awards
    FROM sheets GROUP BY player_id
)
SELECT *, count(*) OVER (PARTITION BY short_name) > 1 AS name_shared FROM players
