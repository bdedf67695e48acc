-- Time-zone change flags per team date and their count over the seven days before.
WITH f AS (
    SELECT team, game_date, season,
           CAST(COALESCE(venue_tz <> LAG(venue_tz) OVER (PARTITION BY team, season ORDER BY game_date),
                         FALSE) AS INTEGER) AS tz_change
    FROM schedules)
SELECT r.team, r.game_date, r.season, r.tz_change,
       CAST(COALESCE((SELECT SUM(o.tz_change) FROM f o
                      WHERE o.team = r.team AND o.season = r.season
                        AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 7
                                                         AND CAST(r.game_date AS DATE) - 1), 0)
            AS INTEGER) AS travel_fatigue
FROM f r
