-- Per slate date: games, the earliest parsable UTC start and the report time an hour
-- before it (now + 5 minutes when that is not after now = 15:00 UTC of the date; now +
-- 30 minutes without a start time).
WITH slate AS ({{ stored_slate }}),
day AS (
    SELECT game_date, count(*) AS games,
           min(CASE WHEN regexp_full_match(game_datetime,
                        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|\+00:00)')
                    THEN CAST(CAST(replace(replace(game_datetime, 'Z', ''), '+00:00', '') AS TIMESTAMP) AS TIMESTAMP)
               END) AS first_pitch,
           CAST(game_date AS DATE) + INTERVAL 15 HOUR AS now
    FROM slate GROUP BY game_date)
SELECT game_date, games, first_pitch,
       CASE WHEN first_pitch IS NULL THEN now + INTERVAL 30 MINUTE
            WHEN first_pitch - INTERVAL 60 MINUTE <= now THEN now + INTERVAL 5 MINUTE
            ELSE first_pitch - INTERVAL 60 MINUTE END AS report_at
FROM day
