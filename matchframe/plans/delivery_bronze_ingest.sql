-- The typed ball feed: thirty columns cast, balls without a numeric season dropped.
SELECT comment_id, season, match_id, match_name, home_team, away_team, batting_team,
       innings_id, over, ball, runs,
       CASE isBoundary WHEN 'True' THEN true WHEN 'False' THEN false END AS isBoundary,
       CASE isWide WHEN 'True' THEN true WHEN 'False' THEN false END AS isWide,
       CASE isNoball WHEN 'True' THEN true WHEN 'False' THEN false END AS isNoball,
       batsman1_id, batsman1_name, batsman1_runs, batsman1_balls, bowler1_id, bowler1_name,
       TRY_CAST(bowler1_overs AS FLOAT) AS bowler1_overs, bowler1_maidens, bowler1_runs,
       bowler1_wkts, batsman2_id, batsman2_name, batsman2_runs, batsman2_balls, bowler2_id,
       bowler2_name, TRY_CAST(bowler2_overs AS FLOAT) AS bowler2_overs, bowler2_maidens,
       bowler2_runs, bowler2_wkts, TRY_CAST(wicket_id AS DOUBLE) AS wicket_id,
       wkt_batsman_name, TRY_CAST(wkt_batsman_runs AS FLOAT) AS wkt_batsman_runs,
       TRY_CAST(wkt_batsman_balls AS FLOAT) AS wkt_batsman_balls,
       CASE isRetiredHurt WHEN 'True' THEN true WHEN 'False' THEN false END AS isRetiredHurt,
       commentary
FROM (SELECT * REPLACE (TRY_CAST(trunc(TRY_CAST(trim(season) AS DECIMAL(38,10))) AS INTEGER) AS season) FROM ball_by_ball)
WHERE season IS NOT NULL
