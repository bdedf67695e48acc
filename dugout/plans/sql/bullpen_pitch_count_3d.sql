-- Bullpen pitches over the three days before each day the bullpen pitched.
WITH d AS (
    SELECT team, season, game_date, SUM(pitches) AS pitches
    FROM pitcher_game_logs WHERE role IN ('RP', 'CL')
    GROUP BY team, season, game_date)
SELECT r.team, r.season, r.game_date,
       CAST(COALESCE(SUM(o.pitches), 0) AS BIGINT) AS bullpen_pitch_count_3d
FROM d r LEFT JOIN d o
  ON o.team = r.team AND o.season = r.season
 AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 3 AND CAST(r.game_date AS DATE) - 1
GROUP BY r.team, r.season, r.game_date
