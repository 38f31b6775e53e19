-- The league table after each match day, computed afresh from all matches up to that day.
WITH matches AS (
    SELECT *, CAST(left(start_date, 10) AS DATE) AS day FROM match_summary WHERE stage = 'league'
), sides AS (
    SELECT league, season, day, winner, home_team AS team, home_runs AS rf, home_overs AS bf,
           away_runs AS ra, away_overs AS ba FROM matches WHERE home_team IS NOT NULL
    UNION ALL
    SELECT league, season, day, winner, away_team, away_runs, away_overs, home_runs, home_overs
    FROM matches WHERE away_team IS NOT NULL
), balls AS (
    SELECT * REPLACE (6 * floor(bf) + round(10 * (bf - floor(bf))) AS bf,
                      6 * floor(ba) + round(10 * (ba - floor(ba))) AS ba),
           rf IS NOT NULL AND bf IS NOT NULL AND ra IS NOT NULL AND ba IS NOT NULL AS complete
    FROM sides
), tables AS (
    SELECT league, season, d.day AS match_date, team, count(*) AS played,
           count(*) FILTER (winner = team) AS won,
           2 * count(*) FILTER (winner = team) + count(*) FILTER (winner IS NULL) AS points,
           6.0 * sum(rf) FILTER (complete) / nullif(sum(bf) FILTER (complete), 0)
           - 6.0 * sum(ra) FILTER (complete) / nullif(sum(ba) FILTER (complete), 0) AS net
    FROM (SELECT DISTINCT league, season, day FROM matches) d JOIN balls b USING (league, season)
    WHERE b.day <= d.day GROUP BY ALL
)
SELECT league, season, match_date, team, played, won, points,
       CAST(row_number() OVER (PARTITION BY league, season, match_date
            ORDER BY points DESC, net DESC NULLS LAST, team) AS INTEGER) AS position
FROM tables
