-- One row per team side of each stored game.
SELECT game_id, game_date, season, home_team AS team, 'home' AS side FROM game_logs
UNION ALL
SELECT game_id, game_date, season, away_team AS team, 'away' AS side FROM game_logs
