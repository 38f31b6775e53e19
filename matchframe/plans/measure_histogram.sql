-- Thirty equal-width bins per match measure, empty bins included.
WITH clean AS (
    SELECT id, season, name AS match_name, short_name AS match_short_name, description, league,
           stage, home_team, away_team, toss_won, decision AS toss_decision, winner, result,
           try_strptime(start_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_date,
           try_strptime(end_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS end_date,
           venue_name, home_captain, away_captain, pom AS player_of_match,
           CASE WHEN regexp_full_match(points, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(points AS DOUBLE) END AS points,
           home_overs AS home_team_overs, home_runs AS home_team_runs,
           home_wickets AS home_team_wickets_lost, home_boundaries AS home_team_boundaries,
           away_overs AS away_team_overs, away_runs AS away_team_runs,
           away_wickets AS away_team_wickets_lost, away_boundaries AS away_team_boundaries,
           umpire1, umpire2, tv_umpire, referee, reserve_umpire, highlights, home_key_bowler,
           away_key_bowler,
           CAST(string_split(first_inning_score, '/')[1] AS INTEGER) AS runs_scored_1st_inning,
           CAST(string_split(first_inning_score, '/')[2] AS INTEGER) AS wickets_lost_1st_inning,
           CAST(string_split(second_inning_score, '/')[1] AS INTEGER) AS runs_scored_2nd_inning,
           CAST(string_split(second_inning_score, '/')[2] AS INTEGER) AS wickets_lost_2nd_inning
    FROM match_summary
    WHERE first_inning_score IS NOT NULL
),
featured AS (
    SELECT *,
           home_team_runs + away_team_runs AS total_score,
           home_team_runs - away_team_runs AS score_difference,
           home_team_wickets_lost + away_team_wickets_lost AS total_wickets,
           home_team_wickets_lost - away_team_wickets_lost AS wickets_difference,
           (epoch_us(end_date) - epoch_us(start_date)) / 60000000.0 AS match_duration,
           CASE WHEN toss_won = winner THEN 1 ELSE 0 END AS toss_advantage,
           CASE WHEN home_team = winner THEN 1 ELSE 0 END AS home_advantage,
           home_team_boundaries + away_team_boundaries AS total_boundaries,
           home_team_boundaries - away_team_boundaries AS boundaries_difference,
           CASE WHEN home_team_overs + away_team_overs <> 0
                THEN (home_team_runs + away_team_runs) / (home_team_overs + away_team_overs)
           END AS run_rate,
           CASE WHEN home_team_overs + away_team_overs <> 0
                THEN (home_team_wickets_lost + away_team_wickets_lost)
                     / (home_team_overs + away_team_overs)
           END AS wicket_rate,
           CAST(isodow(start_date) - 1 AS INTEGER) AS match_day,
           CAST(month(start_date) AS INTEGER) AS match_month,
           CASE WHEN home_team IS NOT NULL
                THEN avg(home_team_runs) OVER (PARTITION BY home_team) END AS home_team_performance,
           CASE WHEN away_team IS NOT NULL
                THEN avg(away_team_runs) OVER (PARTITION BY away_team) END AS away_team_performance
    FROM clean
),
long AS (SELECT row_key, column_name, value FROM (UNPIVOT (SELECT id AS row_key, CAST(total_score AS DOUBLE) AS total_score, CAST(score_difference AS DOUBLE) AS score_difference, CAST(total_boundaries AS DOUBLE) AS total_boundaries, CAST(boundaries_difference AS DOUBLE) AS boundaries_difference FROM featured) ON total_score, score_difference, total_boundaries, boundaries_difference INTO NAME column_name VALUE value)),
ranges AS (
    SELECT column_name,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM long GROUP BY column_name
),
grid AS (
    SELECT column_name, CAST(b AS INTEGER) AS bin, lo + b * ((hi - lo) / 30) AS bin_start,
           lo + (b + 1) * ((hi - lo) / 30) AS bin_end, hi
    FROM ranges CROSS JOIN range(30) AS t(b)
),
binned AS (
    SELECT l.row_key, l.column_name, g.bin
    FROM long l JOIN grid g ON l.column_name = g.column_name AND l.value >= g.bin_start
         AND (l.value < g.bin_end OR (g.bin = 29 AND l.value <= g.hi))
)
SELECT g.column_name, g.bin, g.bin_start, g.bin_end, count(b.row_key) AS count
FROM grid g LEFT JOIN binned b ON b.column_name = g.column_name AND b.bin = g.bin
GROUP BY g.column_name, g.bin, g.bin_start, g.bin_end
