-- Raw ball rows as delivered.
SELECT count(*) AS row_count FROM ball_by_ball
