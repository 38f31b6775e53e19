-- The ten batters whose shares of wickets, dots, ones, twos, fours and sixes are nearest to each batter's.
WITH balls AS (
    SELECT batsman1_id AS batter_id, wicket_id IS NOT NULL AS wicket,
           runs - CASE WHEN isNoball = 'True' THEN 1 ELSE 0 END AS bat
    FROM (SELECT DISTINCT * FROM ball_by_ball) WHERE isWide IS DISTINCT FROM 'True'
), profiles AS (
    SELECT batter_id,
           count(*) FILTER (wicket) / count(*) AS outs,
           count(*) FILTER (NOT wicket AND bat < 1) / count(*) AS dots,
           count(*) FILTER (NOT wicket AND bat = 1) / count(*) AS ones,
           count(*) FILTER (NOT wicket AND bat BETWEEN 2 AND 3) / count(*) AS twos,
           count(*) FILTER (NOT wicket AND bat BETWEEN 4 AND 5) / count(*) AS fours,
           count(*) FILTER (NOT wicket AND bat > 5) / count(*) AS sixes
    FROM balls GROUP BY batter_id HAVING count(*) >= 60
), pairs AS (
    SELECT a.batter_id, b.batter_id AS similar_id,
           sqrt((a.outs - b.outs) ** 2 + (a.dots - b.dots) ** 2 + (a.ones - b.ones) ** 2
                + (a.twos - b.twos) ** 2 + (a.fours - b.fours) ** 2 + (a.sixes - b.sixes) ** 2) AS distance
    FROM profiles a JOIN profiles b ON a.batter_id <> b.batter_id
)
SELECT batter_id, CAST(row_number() OVER (PARTITION BY batter_id ORDER BY distance, similar_id) AS INTEGER) AS rank,
       similar_id, distance
FROM pairs QUALIFY rank <= 10
