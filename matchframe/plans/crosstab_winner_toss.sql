-- Matches per winner and toss decision, zero for empty cells.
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
)
SELECT winner, count(*) FILTER (WHERE toss_decision = 'BAT FIRST') AS bat_first,
       count(*) FILTER (WHERE toss_decision = 'BOWL FIRST') AS bowl_first
FROM clean WHERE winner IS NOT NULL AND toss_decision IS NOT NULL GROUP BY winner
