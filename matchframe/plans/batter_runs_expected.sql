-- Runs off the bat per batter and league season beside what the same overs gave on average.
WITH balls AS (
    SELECT league, m.season, over, batsman1_id AS batter_id,
           runs - CASE WHEN isNoball = 'True' THEN 1 ELSE 0 END AS bat
    FROM (SELECT DISTINCT * FROM ball_by_ball) JOIN match_summary m ON m.id = match_id
    WHERE isWide IS DISTINCT FROM 'True'
), means AS (
    SELECT league, season, over, avg(bat) AS mean FROM balls GROUP BY ALL
)
SELECT league, season, batter_id, count(*) AS balls, CAST(sum(bat) AS BIGINT) AS bat_runs,
       sum(mean) AS expected_runs, sum(bat) / nullif(sum(mean), 0) AS run_ratio
FROM balls JOIN means USING (league, season, over) GROUP BY league, season, batter_id
