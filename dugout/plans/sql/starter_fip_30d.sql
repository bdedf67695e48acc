-- Each start's trailing 30-day FIP from the pitcher's earlier starts of the season.
WITH sp AS (SELECT *, row_number() OVER () AS rid FROM pitcher_game_logs WHERE role = 'SP'),
sums AS (
    SELECT r.rid, r.pitcher_id, r.game_id, r.game_date, r.season,
           SUM(o.home_runs_allowed) AS hr, SUM(o.walks) AS bb, SUM(o.strikeouts) AS k,
           CAST(SUM(CAST(o.innings_pitched AS DECIMAL(24, 6))) AS DOUBLE) AS ip
    FROM sp r LEFT JOIN sp o
      ON o.pitcher_id = r.pitcher_id AND o.season = r.season
     AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 30
                                      AND CAST(r.game_date AS DATE) - 1
    GROUP BY r.rid, r.pitcher_id, r.game_id, r.game_date, r.season)
SELECT pitcher_id, game_id, game_date, season,
       CASE WHEN ip > 0 THEN (13 * hr + 3 * bb - 2 * k) / ip + 3.15 END AS sp_fip_30d
FROM sums
