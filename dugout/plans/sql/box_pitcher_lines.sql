-- One stat line per pitcher appearance of the completed games' latest box scores.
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
           list_filter(homePitchers, lambda e: e.personId IS NOT NULL AND e.personId <> 0) AS ps
    FROM chosen
    UNION ALL
    SELECT game_id, game_date, season, COALESCE(teamInfo.away.abbreviation, '') AS team,
           list_filter(awayPitchers, lambda e: e.personId IS NOT NULL AND e.personId <> 0) AS ps
    FROM chosen),
lines AS (
    SELECT game_id, game_date, season, team, generate_subscripts(ps, 1) AS n, unnest(ps) AS e
    FROM sides),
vals AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(e.h), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(e.h) AS BIGINT), 0) ELSE 0 END AS h,
        CASE WHEN regexp_full_match(trim(e.bb), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(e.bb) AS BIGINT), 0) ELSE 0 END AS bb,
        CASE WHEN regexp_full_match(trim(e.k), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(e.k) AS BIGINT), 0) ELSE 0 END AS k,
        CASE WHEN regexp_full_match(trim(e.er), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(e.er) AS BIGINT), 0) ELSE 0 END AS er,
        CASE WHEN regexp_full_match(trim(e.hr), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(e.hr) AS BIGINT), 0) ELSE 0 END AS hr,
        CASE WHEN regexp_full_match(trim(e.p), '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(trim(e.p) AS BIGINT), 0) ELSE 0 END AS p
    FROM lines)
SELECT CAST(e.personId AS VARCHAR) AS pitcher_id, game_id, game_date, season, team,
       CASE WHEN n = 1 THEN 'SP' ELSE 'RP' END AS role, '' AS handedness, FALSE AS is_closer,
       COALESCE(TRY_CAST(trim(e.ip) AS DOUBLE), 0.0) AS innings_pitched,
       k AS strikeouts, bb AS walks, er AS earned_runs, h AS hits_allowed,
       hr AS home_runs_allowed, p AS pitches, h + bb + k AS batters_faced
FROM vals
