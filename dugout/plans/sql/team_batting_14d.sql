-- Each batting line with its team's trailing 14-day strikeout rate and isolated power.
WITH t AS (SELECT *, row_number() OVER () AS rid FROM team_batting),
sums AS (
    SELECT r.rid, r.team, r.game_id, r.game_date, r.season,
           SUM(o.strikeouts) AS k, SUM(o.plate_appearances) AS pa, SUM(o.doubles) AS d2,
           SUM(o.triples) AS d3, SUM(o.home_runs) AS hr, SUM(o.at_bats) AS ab
    FROM t r LEFT JOIN t o
      ON o.team = r.team AND o.season = r.season
     AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 14
                                      AND CAST(r.game_date AS DATE) - 1
    GROUP BY r.rid, r.team, r.game_id, r.game_date, r.season)
SELECT team, game_id, game_date, season,
       CASE WHEN pa > 0 THEN CAST(k AS DOUBLE) / pa END AS team_k_pct_14d,
       CASE WHEN ab > 0 THEN CAST(d2 + 2 * d3 + 3 * hr AS DOUBLE) / ab END AS team_iso_14d
FROM sums
