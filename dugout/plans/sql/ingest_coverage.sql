-- Games found and completed per season and seven-day range, by latest landing.
WITH latest AS (
    SELECT *, CAST(game_date AS DATE) AS d FROM game_feed
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_id DESC, pos DESC) = 1),
r AS (
    SELECT CAST(year(d) AS BIGINT) AS season,
           make_date(year(d), 1, 1) + CAST(7 * floor((dayofyear(d) - 1) / 7) AS INTEGER) AS range_start,
           make_date(year(d), 12, 31) AS dec31,
           status = 'Final' AND game_type IN ('R', 'F', 'D', 'L', 'W') AS done
    FROM latest)
SELECT season, range_start, least(range_start + 6, dec31) AS range_end,
       CAST(count(*) AS BIGINT) AS games_found, CAST(count(*) FILTER (WHERE done) AS BIGINT) AS games_completed
FROM r GROUP BY season, range_start, dec31
