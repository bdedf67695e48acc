-- Days since the previous start (5 if none) and its pitch count (90 if none).
SELECT pitcher_id, game_id, game_date, season,
       CAST(COALESCE(CAST(game_date AS DATE) - CAST(LAG(game_date) OVER w AS DATE), 5) AS BIGINT)
           AS sp_rest_days,
       CAST(COALESCE(LAG(pitches) OVER w, 90) AS BIGINT) AS sp_last_pitch_count
FROM pitcher_game_logs
WHERE role = 'SP'
WINDOW w AS (PARTITION BY pitcher_id, season ORDER BY game_date, game_id, pitches)
