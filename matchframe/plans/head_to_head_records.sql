-- Meetings and results per unordered pair of teams.
SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
       count(*) AS matches,
       count(*) FILTER (WHERE winner = least(home_team, away_team)) AS team_a_wins,
       count(*) FILTER (WHERE winner = greatest(home_team, away_team)) AS team_b_wins,
       count(*) FILTER (WHERE winner IS NULL) AS no_result
FROM match_summary WHERE home_team IS NOT NULL AND away_team IS NOT NULL
GROUP BY ALL
