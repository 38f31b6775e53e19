-- Matches, wins and win rate per captain and team.
SELECT captain, team, count(*) AS matches, count(winner) AS decided,
       count(*) FILTER (WHERE team = winner) AS wins,
       CASE WHEN count(winner) > 0 THEN count(*) FILTER (WHERE team = winner) / count(winner) END
           AS win_rate
FROM (SELECT home_captain AS captain, home_team AS team, winner FROM match_summary
      UNION ALL
      SELECT away_captain, away_team, winner FROM match_summary)
WHERE captain IS NOT NULL AND team IS NOT NULL
GROUP BY captain, team
