-- One feature row per stored game: starter, offense, bullpen and context parts, then
-- the home-win label.
WITH starter AS ({{ starter_features }}),
offense AS ({{ offense_features }}),
bullpen AS ({{ bullpen_features }}),
context AS ({{ context_features }}),
label AS ({{ label_games }})
SELECT g.game_id, g.game_date,
       s.* EXCLUDE (game_id), o.* EXCLUDE (game_id), b.* EXCLUDE (game_id),
       c.* EXCLUDE (game_id), l.target_home_win
FROM game_logs g
LEFT JOIN starter s ON s.game_id = g.game_id
LEFT JOIN offense o ON o.game_id = g.game_id
LEFT JOIN bullpen b ON b.game_id = g.game_id
LEFT JOIN context c ON c.game_id = g.game_id
LEFT JOIN label l ON l.game_id = g.game_id
