-- Balls, runs off the bat and dismissals of every striker against every bowler.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT batter_id, bowler_id, balls, bat_runs, dismissals, 100.0 * bat_runs / balls AS strike_rate
FROM (SELECT batsman1_id AS batter_id, bowler1_id AS bowler_id, count(*) AS balls,
             CAST(sum(runs) - count(*) FILTER (WHERE isNoball = 'True') AS BIGINT) AS bat_runs,
             count(*) FILTER (WHERE TRY_CAST(trunc(TRY_CAST(trim(wicket_id) AS DECIMAL(38,10))) AS BIGINT) = batsman1_id) AS dismissals
      FROM balls WHERE NOT coalesce(isWide = 'True', false)
      GROUP BY batsman1_id, bowler1_id)
