-- Win rate after choosing to bat, beside that after choosing to bowl in similar matches.
WITH team_rows AS (
    SELECT id, try_strptime(start_date, ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS start_date, team,
           coalesce(winner = team, false) AS won
    FROM match_summary, LATERAL (SELECT unnest([home_team, away_team]) AS team) WHERE team IS NOT NULL
), form AS (
    SELECT id, team, coalesce(sum(won::INT) OVER (PARTITION BY team ORDER BY start_date, id
                                                  ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS wins
    FROM team_rows
), games AS (
    SELECT league, trim(venue_name) AS ground, decision, m.id, winner = toss_won AS won,
           t.wins - o.wins AS edge
    FROM match_summary m JOIN form t ON t.id = m.id AND t.team = toss_won
    JOIN form o ON o.id = m.id AND o.team <> toss_won
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL AND winner IS NOT NULL
          AND toss_won IN (home_team, away_team)
), compared AS (
    SELECT a.league, a.id, any_value(a.won::INT) AS won, avg(b.won::INT) AS partners
    FROM games a JOIN games b ON a.league = b.league AND a.ground = b.ground AND abs(a.edge - b.edge) <= 1
    WHERE a.decision = 'BAT FIRST' AND b.decision = 'BOWL FIRST' GROUP BY a.league, a.id
)
SELECT league, count(*) AS matches, avg(won) AS bat_first_win_rate, avg(partners) AS bowl_first_win_rate,
       avg(won) - avg(partners) AS effect
FROM compared GROUP BY league
