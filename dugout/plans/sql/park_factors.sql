-- Park factors as ratios.
SELECT Venue AS venue_name,
       CASE WHEN Basic > 10 THEN Basic / 100 ELSE Basic END AS park_factor_runs,
       CASE WHEN HR > 10 THEN HR / 100 ELSE HR END AS park_factor_hr
FROM park_export
