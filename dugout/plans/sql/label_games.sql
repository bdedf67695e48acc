-- Home-win label of each stored game.
SELECT game_id, game_date,
       CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
            WHEN home_score > away_score THEN 1 ELSE 0 END AS target_home_win
FROM game_logs
