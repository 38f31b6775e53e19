-- Every rule that a match breaks.
WITH dated AS (
    SELECT *, try_strptime(start_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS starts,
           try_strptime(end_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS ends
    FROM match_summary
)
SELECT id AS match_id, 'missing_team' AS rule FROM dated
WHERE home_team IS NULL OR away_team IS NULL
UNION ALL SELECT id, 'missing_first_score' FROM dated WHERE first_inning_score IS NULL
UNION ALL SELECT id, 'bad_score' FROM dated
WHERE NOT regexp_full_match(coalesce(first_inning_score, '0'), '[0-9]+(/[0-9]+)?')
   OR NOT regexp_full_match(coalesce(second_inning_score, '0'), '[0-9]+(/[0-9]+)?')
UNION ALL SELECT id, 'bad_date' FROM dated
WHERE starts IS NULL OR (end_date IS NOT NULL AND ends IS NULL)
UNION ALL SELECT id, 'ends_before_start' FROM dated WHERE ends < starts
UNION ALL SELECT id, 'winner_not_in_match' FROM dated
WHERE winner <> home_team AND winner <> away_team
