-- Balls that break a rule, with the first rule broken.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
checked AS (
    SELECT match_id, innings_id, comment_id,
        CASE
          WHEN TRY_CAST(trim(season) AS DECIMAL(38,10)) IS NULL THEN 'season_not_numeric'
          WHEN match_id NOT IN (SELECT id FROM match_summary WHERE id IS NOT NULL)
            THEN 'unknown_match'
          WHEN NOT coalesce(batting_team = home_team OR batting_team = away_team, false)
            THEN 'batting_team_not_in_match'
          WHEN (isBoundary IS NOT NULL AND isBoundary NOT IN ('True', 'False'))
            OR (isWide IS NOT NULL AND isWide NOT IN ('True', 'False'))
            OR (isNoball IS NOT NULL AND isNoball NOT IN ('True', 'False'))
            OR (isRetiredHurt IS NOT NULL AND isRetiredHurt NOT IN ('True', 'False'))
            THEN 'bad_flag'
          WHEN NOT coalesce(over BETWEEN 1 AND 20, false) THEN 'over_out_of_range'
        END AS reason
    FROM balls
)
SELECT * FROM checked WHERE reason IS NOT NULL
