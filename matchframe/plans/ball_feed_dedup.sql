-- One row per ball; copies of a ball are identical.
SELECT DISTINCT * FROM ball_by_ball
