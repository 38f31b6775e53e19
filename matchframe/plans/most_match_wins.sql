-- Matches won per team.
SELECT winner AS team, count(*) AS wins FROM match_summary WHERE winner IS NOT NULL GROUP BY winner
