-- Each starting line with its provider season SIERA, once per matching stats row.
SELECT p.pitcher_id, p.game_id, p.game_date, p.season, s.siera AS sp_sierra_std
FROM pitcher_game_logs p
LEFT JOIN pitching_export s ON CAST(s.idfg AS VARCHAR) = p.pitcher_id AND s.season = p.season
WHERE p.role = 'SP'
