-- Each day's not-yet-final counted games from the landing on the game's own day.
SELECT CAST(game_id AS VARCHAR) AS game_id, COALESCE(game_date, '') AS game_date,
       COALESCE(home_name, '') AS home_team, COALESCE(away_name, '') AS away_team,
       COALESCE(home_name, '') AS home_team_abbrev, COALESCE(away_name, '') AS away_team_abbrev,
       COALESCE(venue_name, '') AS venue_name, COALESCE(game_datetime, '') AS game_datetime,
       COALESCE(home_probable_pitcher, '') AS home_probable_pitcher,
       COALESCE(away_probable_pitcher, '') AS away_probable_pitcher
FROM game_feed
WHERE batch_id = CAST(replace(game_date, '-', '') AS BIGINT)
  AND game_type IN ('R', 'F', 'D', 'L', 'W') AND status <> 'Final'
QUALIFY row_number() OVER (PARTITION BY game_date, game_id ORDER BY pos DESC) = 1
