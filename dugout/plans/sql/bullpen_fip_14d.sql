-- Bullpen FIP over the 14 days before each day the bullpen pitched.
WITH d AS (
    SELECT team, season, game_date, SUM(home_runs_allowed) AS hr, SUM(walks) AS bb,
           SUM(strikeouts) AS k, SUM(CAST(innings_pitched AS DECIMAL(24, 6))) AS ip
    FROM pitcher_game_logs WHERE role IN ('RP', 'CL')
    GROUP BY team, season, game_date),
w AS (
    SELECT r.team, r.season, r.game_date, SUM(o.hr) AS hr, SUM(o.bb) AS bb, SUM(o.k) AS k,
           CAST(SUM(o.ip) AS DOUBLE) AS ip
    FROM d r LEFT JOIN d o
      ON o.team = r.team AND o.season = r.season
     AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 14
                                      AND CAST(r.game_date AS DATE) - 1
    GROUP BY r.team, r.season, r.game_date)
SELECT team, season, game_date,
       CASE WHEN ip > 0 THEN (13 * hr + 3 * bb - 2 * k) / ip + 3.15 END AS bullpen_xfip_14d
FROM w
