-- Chases and their success rate per 20-run target band.
SELECT band_start, count(*) AS chases, count(*) FILTER (WHERE success) AS successful,
       count(*) FILTER (WHERE success) / count(*) AS success_rate
FROM (SELECT CAST(20 * floor((TRY_CAST(trunc(TRY_CAST(trim(string_split(first_inning_score, '/')[1]) AS DECIMAL(38,10))) AS INTEGER) + 1) / 20) AS INTEGER) AS band_start,
             coalesce((winner = toss_won) = (decision = 'BOWL FIRST'), false)
                 AS success
      FROM match_summary
      WHERE first_inning_score IS NOT NULL AND second_inning_score IS NOT NULL
        AND winner IS NOT NULL AND decision IS NOT NULL)
WHERE band_start IS NOT NULL
GROUP BY band_start
