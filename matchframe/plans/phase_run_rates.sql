-- Runs, legal balls, wickets and run rate per season, batting team and phase.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT season, batting_team, phase, runs, legal_balls, wickets,
       CASE WHEN legal_balls <> 0 THEN 6.0 * runs / legal_balls END AS run_rate
FROM (SELECT m.season, b.batting_team, b.phase, CAST(sum(b.runs) AS BIGINT) AS runs,
             count(*) FILTER (WHERE b.legal) AS legal_balls, count(b.wicket_id) AS wickets
      FROM (SELECT *, CASE WHEN over BETWEEN 1 AND 6 THEN 'powerplay'
                           WHEN over BETWEEN 7 AND 15 THEN 'middle'
                           WHEN over BETWEEN 16 AND 20 THEN 'death' END AS phase,
                      NOT coalesce(isWide = 'True', false) AND NOT coalesce(isNoball = 'True', false) AS legal
            FROM balls) b
      LEFT JOIN match_summary m ON m.id = b.match_id
      WHERE b.phase IS NOT NULL
      GROUP BY m.season, b.batting_team, b.phase)
