-- Each side's count of time-zone changes over the seven days before the game.
WITH f AS (
    SELECT team, game_date, season,
           CAST(COALESCE(venue_tz <> LAG(venue_tz) OVER (PARTITION BY team, season ORDER BY game_date),
                         FALSE) AS INTEGER) AS tz_change
    FROM schedules),
t AS (
    SELECT r.team, r.season, r.game_date,
           COALESCE((SELECT SUM(o.tz_change) FROM f o
                     WHERE o.team = r.team AND o.season = r.season
                       AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 7
                                                        AND CAST(r.game_date AS DATE) - 1), 0) AS fatigue
    FROM f r)
SELECT g.game_id, CAST(COALESCE(h.fatigue, 0) AS INTEGER) AS home_travel_fatigue,
       CAST(COALESCE(a.fatigue, 0) AS INTEGER) AS away_travel_fatigue
FROM game_logs g
LEFT JOIN t h ON h.team = g.home_team AND h.season = g.season AND h.game_date = g.game_date
LEFT JOIN t a ON a.team = g.away_team AND a.season = g.season AND a.game_date = g.game_date
