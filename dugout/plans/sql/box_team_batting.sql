-- One batting line per side of the completed games' latest box scores.
WITH latest AS (
    SELECT * FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_id DESC, pos DESC) = 1),
box AS (
    SELECT * FROM boxscores
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_id DESC, pos DESC) = 1),
chosen AS (
    SELECT b.*, l.game_date, CAST(year(CAST(l.game_date AS DATE)) AS BIGINT) AS season
    FROM latest l JOIN box b ON b.game_id = CAST(l.game_id AS VARCHAR)
    WHERE l.status = 'Final' AND l.game_type IN ('R', 'F', 'D', 'L', 'W')),
sides AS (
    SELECT game_id, game_date, season, COALESCE(teamInfo.home.abbreviation, '') AS team,
           homeBattingTotals AS t,
           list_filter(homeBatters, lambda b: b.personId IS NOT NULL AND b.personId <> 0) AS bs
    FROM chosen
    UNION ALL
    SELECT game_id, game_date, season, COALESCE(teamInfo.away.abbreviation, '') AS team,
           awayBattingTotals AS t,
           list_filter(awayBatters, lambda b: b.personId IS NOT NULL AND b.personId <> 0) AS bs
    FROM chosen),
v AS (
    SELECT team, game_id, game_date, season,
        CASE WHEN regexp_full_match(trim(t.ab), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(t.ab) AS BIGINT), 0) ELSE 0 END AS ab,
        CASE WHEN regexp_full_match(trim(t.h), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(t.h) AS BIGINT), 0) ELSE 0 END AS h,
        CASE WHEN regexp_full_match(trim(t.hr), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(t.hr) AS BIGINT), 0) ELSE 0 END AS hr,
        CASE WHEN regexp_full_match(trim(t.bb), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(t.bb) AS BIGINT), 0) ELSE 0 END AS bb,
        CASE WHEN regexp_full_match(trim(t.k), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(t.k) AS BIGINT), 0) ELSE 0 END AS k,
        CAST(COALESCE(list_sum(list_transform(bs, lambda b: CASE WHEN regexp_full_match(trim(b.doubles), '[+-]?[0-9]+')
             THEN COALESCE(TRY_CAST(trim(b.doubles) AS BIGINT), 0) ELSE 0 END)), 0) AS BIGINT) AS d2,
        CAST(COALESCE(list_sum(list_transform(bs, lambda b: CASE WHEN regexp_full_match(trim(b.triples), '[+-]?[0-9]+')
             THEN COALESCE(TRY_CAST(trim(b.triples) AS BIGINT), 0) ELSE 0 END)), 0) AS BIGINT) AS d3
    FROM sides)
SELECT team, game_id, game_date, season, ab + bb AS plate_appearances, ab AS at_bats,
       h AS hits, d2 AS doubles, d3 AS triples, hr AS home_runs, k AS strikeouts, bb AS walks
FROM v
