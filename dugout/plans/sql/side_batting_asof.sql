-- Each game side with its team's latest trailing batting state on or before the game date.
WITH t AS (SELECT *, row_number() OVER () AS rid FROM team_batting),
sums AS (
    SELECT r.rid, r.team, r.game_id, r.game_date, r.season,
           SUM(o.strikeouts) AS k, SUM(o.plate_appearances) AS pa, SUM(o.doubles) AS d2,
           SUM(o.triples) AS d3, SUM(o.home_runs) AS hr, SUM(o.at_bats) AS ab
    FROM t r LEFT JOIN t o
      ON o.team = r.team AND o.season = r.season
     AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 14 AND CAST(r.game_date AS DATE) - 1
    GROUP BY r.rid, r.team, r.game_id, r.game_date, r.season),
state AS (
    SELECT team, season, CAST(game_date AS DATE) AS d,
           max(CASE WHEN pa > 0 THEN CAST(k AS DOUBLE) / pa END) AS team_k_pct_14d,
           max(CASE WHEN ab > 0 THEN CAST(d2 + 2 * d3 + 3 * hr AS DOUBLE) / ab END) AS team_iso_14d
    FROM sums GROUP BY team, season, game_date),
sides AS (
    SELECT game_id, season, CAST(game_date AS DATE) AS d, home_team AS team, 'home' AS side FROM game_logs
    UNION ALL
    SELECT game_id, season, CAST(game_date AS DATE) AS d, away_team AS team, 'away' AS side FROM game_logs)
SELECT s.game_id, s.side, s.team, st.team_k_pct_14d, st.team_iso_14d
FROM sides s ASOF LEFT JOIN state st ON s.team = st.team AND s.season = st.season AND s.d >= st.d
