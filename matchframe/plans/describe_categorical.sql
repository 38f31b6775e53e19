-- Count, distinct count, top value and its frequency of each text column of the cleaned matches.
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
long AS (SELECT column_name, value FROM (UNPIVOT (SELECT CAST(match_name AS VARCHAR) AS match_name, CAST(match_short_name AS VARCHAR) AS match_short_name, CAST(description AS VARCHAR) AS description, CAST(league AS VARCHAR) AS league, CAST(stage AS VARCHAR) AS stage, CAST(home_team AS VARCHAR) AS home_team, CAST(away_team AS VARCHAR) AS away_team, CAST(toss_won AS VARCHAR) AS toss_won, CAST(toss_decision AS VARCHAR) AS toss_decision, CAST(winner AS VARCHAR) AS winner, CAST(result AS VARCHAR) AS result, CAST(venue_name AS VARCHAR) AS venue_name, CAST(home_captain AS VARCHAR) AS home_captain, CAST(away_captain AS VARCHAR) AS away_captain, CAST(player_of_match AS VARCHAR) AS player_of_match, CAST(umpire1 AS VARCHAR) AS umpire1, CAST(umpire2 AS VARCHAR) AS umpire2, CAST(tv_umpire AS VARCHAR) AS tv_umpire, CAST(referee AS VARCHAR) AS referee, CAST(reserve_umpire AS VARCHAR) AS reserve_umpire, CAST(highlights AS VARCHAR) AS highlights, CAST(home_key_bowler AS VARCHAR) AS home_key_bowler, CAST(away_key_bowler AS VARCHAR) AS away_key_bowler FROM clean) ON match_name, match_short_name, description, league, stage, home_team, away_team, toss_won, toss_decision, winner, result, venue_name, home_captain, away_captain, player_of_match, umpire1, umpire2, tv_umpire, referee, reserve_umpire, highlights, home_key_bowler, away_key_bowler INTO NAME column_name VALUE value)),
freq AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS pos
    FROM freq
),
stats AS (
    SELECT column_name, sum(n) AS count, count(*) AS unique, min(value) AS first,
           max(value) AS last FROM freq GROUP BY column_name
)
SELECT n.column_name, CAST(coalesce(s.count, 0) AS BIGINT) AS count,
       coalesce(s.unique, 0) AS unique, r.value AS top, r.n AS freq
FROM (VALUES ('match_name'), ('match_short_name'), ('description'), ('league'), ('stage'), ('home_team'), ('away_team'), ('toss_won'), ('toss_decision'), ('winner'), ('result'), ('venue_name'), ('home_captain'), ('away_captain'), ('player_of_match'), ('umpire1'), ('umpire2'), ('tv_umpire'), ('referee'), ('reserve_umpire'), ('highlights'), ('home_key_bowler'), ('away_key_bowler')) AS n(column_name) LEFT JOIN stats s USING (column_name)
LEFT JOIN ranked r ON r.column_name = n.column_name AND r.pos = 1
