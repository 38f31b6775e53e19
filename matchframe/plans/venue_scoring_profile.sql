-- Matches, mean first-innings runs and batting-first win rate per ground.
SELECT trim(venue_name) AS venue, count(*) AS matches, avg(TRY_CAST(trunc(TRY_CAST(trim(string_split(first_inning_score, '/')[1]) AS DECIMAL(38,10))) AS INTEGER)) AS mean_first_innings_runs,
       avg(CASE WHEN coalesce((winner = toss_won) = (decision = 'BAT FIRST'), false)
                THEN 1.0 ELSE 0.0 END) FILTER (WHERE winner IS NOT NULL AND decision IS NOT NULL)
           AS bat_first_win_rate
FROM match_summary WHERE venue_name IS NOT NULL
GROUP BY trim(venue_name)
