-- A team's win rate with and without each of its players.
WITH sheets AS (
    SELECT DISTINCT match_id, player_id, team, is_playing, season, winner = team AS won
    FROM team_sheets JOIN match_summary ON id = match_id WHERE winner IS NOT NULL
), team_matches AS (SELECT DISTINCT match_id, team, season, won FROM sheets),
named AS (SELECT DISTINCT player_id, team, season FROM sheets),
pairs AS (
    SELECT n.player_id, n.team, t.won, coalesce(s.is_playing, false) AS plays
    FROM named n JOIN team_matches t USING (team, season)
    LEFT JOIN sheets s ON s.match_id = t.match_id AND s.player_id = n.player_id AND s.team = n.team
), counts AS (
    SELECT player_id, team, count(*) FILTER (plays) AS matches_with,
           count(*) FILTER (plays AND won) AS wins_with,
           count(*) FILTER (NOT plays) AS matches_without,
           count(*) FILTER (NOT plays AND won) AS wins_without
    FROM pairs GROUP BY player_id, team
)
SELECT *, wins_with / matches_with AS win_rate_with,
       wins_without / nullif(matches_without, 0) AS win_rate_without,
       wins_with / matches_with - wins_without / nullif(matches_without, 0) AS difference
FROM counts WHERE matches_with > 0
