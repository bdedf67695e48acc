-- Park factors of each stored game's venue, 1.0 when unknown.
SELECT g.game_id,
       COALESCE(CASE WHEN p.Basic > 10 THEN p.Basic / 100 ELSE p.Basic END, 1.0) AS park_factor_runs,
       COALESCE(CASE WHEN p.HR > 10 THEN p.HR / 100 ELSE p.HR END, 1.0) AS park_factor_hr
FROM game_logs g LEFT JOIN park_export p ON p.Venue = g.venue_name
