-- Home and away batting lines of each stored game side by side; both sides required.
WITH b AS (SELECT DISTINCT game_id, team, at_bats, hits FROM team_batting)
SELECT g.game_id, h.at_bats AS home_at_bats, a.at_bats AS away_at_bats,
       h.hits AS home_hits, a.hits AS away_hits
FROM game_logs g
JOIN b h ON h.game_id = g.game_id AND h.team = g.home_team
JOIN b a ON a.game_id = g.game_id AND a.team = g.away_team
