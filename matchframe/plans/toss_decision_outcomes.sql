-- Matches, wins and win rate per toss winner and decision.
SELECT toss_won, decision, count(*) AS matches,
       count(*) FILTER (WHERE winner = toss_won) AS wins, count(winner) AS decided,
       CASE WHEN count(winner) > 0
            THEN count(*) FILTER (WHERE winner = toss_won) / count(winner) END AS win_rate
FROM match_summary WHERE toss_won IS NOT NULL AND decision IS NOT NULL
GROUP BY toss_won, decision
