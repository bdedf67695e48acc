-- Each start's trailing 14-day (K - BB) / BF from the pitcher's earlier starts.
WITH sp AS (SELECT *, row_number() OVER () AS rid FROM pitcher_game_logs WHERE role = 'SP'),
sums AS (
    SELECT r.rid, r.pitcher_id, r.game_id, r.game_date, r.season,
           SUM(o.strikeouts) AS k, SUM(o.walks) AS bb, SUM(o.batters_faced) AS bf
    FROM sp r LEFT JOIN sp o
      ON o.pitcher_id = r.pitcher_id AND o.season = r.season
     AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 14
                                      AND CAST(r.game_date AS DATE) - 1
    GROUP BY r.rid, r.pitcher_id, r.game_id, r.game_date, r.season)
SELECT pitcher_id, game_id, game_date, season,
       CASE WHEN bf > 0 THEN CAST(k - bb AS DOUBLE) / bf END AS sp_k_minus_bb_14d
FROM sums
