-- Observations in Fahrenheit, miles per hour and 16-point compass direction.
WITH o AS (
    SELECT lat, lon, obs_date,
           CASE WHEN isnan(tavg) THEN NULL ELSE tavg END AS tavg,
           CASE WHEN isnan(tmax) THEN NULL ELSE tmax END AS tmax,
           CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wspd,
           CASE WHEN isnan(wdir) THEN NULL ELSE wdir END AS wdir
    FROM observations)
SELECT lat, lon, obs_date,
       round_even(COALESCE(tavg, tmax, 0.0) * 9 / 5 + 32, 1) AS temp_f,
       round_even(COALESCE(wspd, 0.0) * 0.621371, 1) AS wind_mph,
       (['N', 'NNE', 'NE', 'ENE', 'E', 'ESE', 'SE', 'SSE', 'S', 'SSW', 'SW', 'WSW', 'W', 'WNW', 'NW', 'NNW'])
           [CAST(round_even(COALESCE(wdir, 0.0) / 22.5, 0) AS BIGINT) % 16 + 1] AS wind_dir
FROM o
