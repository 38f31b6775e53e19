-- Pearson correlation of every ordered pair of numeric columns of the featured matches.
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
long AS (SELECT row_key, column_name, value - avg(value) OVER (PARTITION BY column_name) AS value
         FROM (UNPIVOT (SELECT id AS row_key, CAST(id AS DOUBLE) AS id, CAST(season AS DOUBLE) AS season, CAST(points AS DOUBLE) AS points, CAST(home_team_overs AS DOUBLE) AS home_team_overs, CAST(home_team_runs AS DOUBLE) AS home_team_runs, CAST(home_team_wickets_lost AS DOUBLE) AS home_team_wickets_lost, CAST(home_team_boundaries AS DOUBLE) AS home_team_boundaries, CAST(away_team_overs AS DOUBLE) AS away_team_overs, CAST(away_team_runs AS DOUBLE) AS away_team_runs, CAST(away_team_wickets_lost AS DOUBLE) AS away_team_wickets_lost, CAST(away_team_boundaries AS DOUBLE) AS away_team_boundaries, CAST(runs_scored_1st_inning AS DOUBLE) AS runs_scored_1st_inning, CAST(wickets_lost_1st_inning AS DOUBLE) AS wickets_lost_1st_inning, CAST(runs_scored_2nd_inning AS DOUBLE) AS runs_scored_2nd_inning, CAST(wickets_lost_2nd_inning AS DOUBLE) AS wickets_lost_2nd_inning, CAST(total_score AS DOUBLE) AS total_score, CAST(score_difference AS DOUBLE) AS score_difference, CAST(total_wickets AS DOUBLE) AS total_wickets, CAST(wickets_difference AS DOUBLE) AS wickets_difference, CAST(match_duration AS DOUBLE) AS match_duration, CAST(toss_advantage AS DOUBLE) AS toss_advantage, CAST(home_advantage AS DOUBLE) AS home_advantage, CAST(total_boundaries AS DOUBLE) AS total_boundaries, CAST(boundaries_difference AS DOUBLE) AS boundaries_difference, CAST(run_rate AS DOUBLE) AS run_rate, CAST(wicket_rate AS DOUBLE) AS wicket_rate, CAST(match_day AS DOUBLE) AS match_day, CAST(match_month AS DOUBLE) AS match_month, CAST(home_team_performance AS DOUBLE) AS home_team_performance, CAST(away_team_performance AS DOUBLE) AS away_team_performance FROM (SELECT * FROM featured )) ON id, season, points, home_team_overs, home_team_runs, home_team_wickets_lost, home_team_boundaries, away_team_overs, away_team_runs, away_team_wickets_lost, away_team_boundaries, runs_scored_1st_inning, wickets_lost_1st_inning, runs_scored_2nd_inning, wickets_lost_2nd_inning, total_score, score_difference, total_wickets, wickets_difference, match_duration, toss_advantage, home_advantage, total_boundaries, boundaries_difference, run_rate, wicket_rate, match_day, match_month, home_team_performance, away_team_performance INTO NAME column_name VALUE value)),
pairs AS (
    SELECT x.column_name AS col_x, y.column_name AS col_y, corr(x.value, y.value) AS r
    FROM long x JOIN long y ON x.row_key = y.row_key
    GROUP BY x.column_name, y.column_name
)
SELECT a.column_name AS col_x, b.column_name AS col_y,
       CASE WHEN isnan(p.r) THEN NULL ELSE greatest(-1.0, least(1.0, p.r)) END AS r
FROM (VALUES ('id'), ('season'), ('points'), ('home_team_overs'), ('home_team_runs'), ('home_team_wickets_lost'), ('home_team_boundaries'), ('away_team_overs'), ('away_team_runs'), ('away_team_wickets_lost'), ('away_team_boundaries'), ('runs_scored_1st_inning'), ('wickets_lost_1st_inning'), ('runs_scored_2nd_inning'), ('wickets_lost_2nd_inning'), ('total_score'), ('score_difference'), ('total_wickets'), ('wickets_difference'), ('match_duration'), ('toss_advantage'), ('home_advantage'), ('total_boundaries'), ('boundaries_difference'), ('run_rate'), ('wicket_rate'), ('match_day'), ('match_month'), ('home_team_performance'), ('away_team_performance')) AS a(column_name) CROSS JOIN (VALUES ('id'), ('season'), ('points'), ('home_team_overs'), ('home_team_runs'), ('home_team_wickets_lost'), ('home_team_boundaries'), ('away_team_overs'), ('away_team_runs'), ('away_team_wickets_lost'), ('away_team_boundaries'), ('runs_scored_1st_inning'), ('wickets_lost_1st_inning'), ('runs_scored_2nd_inning'), ('wickets_lost_2nd_inning'), ('total_score'), ('score_difference'), ('total_wickets'), ('wickets_difference'), ('match_duration'), ('toss_advantage'), ('home_advantage'), ('total_boundaries'), ('boundaries_difference'), ('run_rate'), ('wicket_rate'), ('match_day'), ('match_month'), ('home_team_performance'), ('away_team_performance')) AS b(column_name)
LEFT JOIN pairs p ON p.col_x = a.column_name AND p.col_y = b.column_name
