-- Each game's latest landed schedule row.
SELECT * FROM game_feed
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY batch_id DESC, pos DESC) = 1
