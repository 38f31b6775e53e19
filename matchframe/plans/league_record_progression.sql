-- Every beaten record of a league, with its holder and how many days it stood.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
every AS (
    SELECT match_id, 'team_total' AS record, batting_team AS holder, sum(runs) AS value
    FROM balls GROUP BY match_id, innings_id, batting_team
    UNION SELECT match_id, 'batter_runs', CAST(batsman1_id AS VARCHAR), max(batsman1_runs)
    FROM balls GROUP BY match_id, innings_id, batsman1_id
    UNION SELECT match_id, 'bowler_wickets', CAST(bowler1_id AS VARCHAR), count(wicket_id)
    FROM balls GROUP BY match_id, innings_id, bowler1_id
), best AS (
    SELECT league, record, match_id, max(value) AS top,
           any_value(try_strptime(start_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ'])) AS start
    FROM every JOIN match_summary ON id = match_id GROUP BY league, record, match_id
), beaten AS (
    SELECT *, CAST(start AS DATE) AS set_on,
           CAST(lead(CAST(start AS DATE)) OVER (PARTITION BY league, record ORDER BY start, match_id)
                - CAST(start AS DATE) AS INTEGER) AS days_stood
    FROM (SELECT *, max(top) OVER (PARTITION BY league, record ORDER BY start, match_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM best)
    WHERE top > coalesce(before, 0)
)
SELECT league, record, match_id, holder, CAST(value AS BIGINT) AS value, set_on, days_stood
FROM every JOIN beaten USING (match_id, record) WHERE value = top
