-- Relief pitching summed per team, season and day.
SELECT team, season, game_date,
       CAST(SUM(pitches) AS BIGINT) AS pitches,
       CAST(SUM(home_runs_allowed) AS BIGINT) AS home_runs,
       CAST(SUM(walks) AS BIGINT) AS walks,
       CAST(SUM(strikeouts) AS BIGINT) AS strikeouts,
       CAST(SUM(CAST(innings_pitched AS DECIMAL(24, 6))) AS DOUBLE) AS innings
FROM pitcher_game_logs
WHERE role IN ('RP', 'CL')
GROUP BY team, season, game_date
