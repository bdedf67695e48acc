-- Stored pitcher lines, missing hands filled from the register where it names one.
WITH hands AS (
    SELECT pitcher_id, min(throws) AS hand FROM pitcher_register
    WHERE throws IN ('L', 'R') GROUP BY pitcher_id HAVING count(DISTINCT throws) = 1)
SELECT p.* REPLACE (
    CASE WHEN p.handedness IN ('L', 'R') THEN p.handedness ELSE COALESCE(h.hand, '') END AS handedness)
FROM pitcher_game_logs p LEFT JOIN hands h USING (pitcher_id)
