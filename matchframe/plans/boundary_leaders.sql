-- Fours, sixes and boundaries per batter by season and over all seasons, ranked.
WITH balls AS (SELECT DISTINCT * FROM ball_by_ball),
card AS (
    SELECT m.season, m.league, c.match_id, c.innings_id, c.batting_team, c.batter_id,
           c.batter_name, c.peak_runs AS runs, c.peak_balls AS balls, c.fours, c.sixes
    FROM (SELECT match_id, innings_id, batsman1_id AS batter_id,
                 min(batting_team) AS batting_team, min(batsman1_name) AS batter_name,
                 max(batsman1_runs) AS peak_runs, max(batsman1_balls) AS peak_balls,
                 count(*) FILTER (WHERE isBoundary = 'True' AND runs IN (4, 5)) AS fours,
                 count(*) FILTER (WHERE isBoundary = 'True' AND runs IN (6, 7)) AS sixes
          FROM balls GROUP BY match_id, innings_id, batsman1_id) c
    LEFT JOIN match_summary m ON m.id = c.match_id
)
, scoped AS (
    SELECT 'season' AS scope, season, batter_id, min(batter_name) AS batter_name,
           CAST(sum(fours) AS BIGINT) AS fours, CAST(sum(sixes) AS BIGINT) AS sixes,
           count(DISTINCT match_id) AS matches
    FROM card WHERE season IS NOT NULL GROUP BY season, batter_id
    UNION ALL
    SELECT 'all', CAST(NULL AS INTEGER), batter_id, min(batter_name), CAST(sum(fours) AS BIGINT),
           CAST(sum(sixes) AS BIGINT), count(DISTINCT match_id)
    FROM card GROUP BY batter_id
)
SELECT scope, season, batter_id, batter_name, fours, sixes, fours + sixes AS boundaries, matches,
       (fours + sixes) / matches AS boundaries_per_match,
       CAST(rank() OVER (PARTITION BY scope, season ORDER BY fours + sixes DESC) AS INTEGER) AS rank
FROM scoped
