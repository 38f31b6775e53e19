-- Balls and wickets that follow each sequence of one to four balls of an innings.
WITH symbols AS (
    SELECT DISTINCT match_id, innings_id, comment_id,
           CASE WHEN wicket_id IS NOT NULL THEN 'W' WHEN isWide = 'True' THEN 'wd'
                WHEN isNoball = 'True' THEN 'nb' ELSE CAST(runs AS VARCHAR) END AS symbol
    FROM ball_by_ball
), patterns AS (
    SELECT symbol, unnest([
        lag(symbol) OVER w,
        lag(symbol, 2) OVER w || '-' || lag(symbol) OVER w,
        lag(symbol, 3) OVER w || '-' || lag(symbol, 2) OVER w || '-' || lag(symbol) OVER w,
        lag(symbol, 4) OVER w || '-' || lag(symbol, 3) OVER w || '-' || lag(symbol, 2) OVER w || '-'
            || lag(symbol) OVER w]) AS pattern, unnest([1, 2, 3, 4]) AS length
    FROM symbols WINDOW w AS (PARTITION BY match_id, innings_id ORDER BY comment_id)
), every AS (SELECT count(*) FILTER (symbol = 'W') / count(*) AS usual FROM symbols)
SELECT pattern, length, count(*) AS balls, count(*) FILTER (symbol = 'W') AS wickets,
       count(*) FILTER (symbol = 'W') / count(*) AS wicket_rate,
       count(*) FILTER (symbol = 'W') / count(*) / nullif(any_value(usual), 0) AS lift
FROM patterns, every WHERE pattern IS NOT NULL GROUP BY pattern, length
