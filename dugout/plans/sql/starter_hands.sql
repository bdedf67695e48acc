-- Each game's starters' hands; unknown or null hands are 'R'.
WITH h AS (
    SELECT pitcher_id, season, handedness FROM pitcher_game_logs WHERE role = 'SP'
    QUALIFY row_number() OVER (PARTITION BY pitcher_id, season ORDER BY game_date DESC, game_id DESC) = 1)
SELECT g.game_id, COALESCE(hh.handedness, 'R') AS home_sp_hand, COALESCE(ah.handedness, 'R') AS away_sp_hand
FROM game_logs g
LEFT JOIN h hh ON hh.pitcher_id = g.home_sp_id AND hh.season = g.season
LEFT JOIN h ah ON ah.pitcher_id = g.away_sp_id AND ah.season = g.season
