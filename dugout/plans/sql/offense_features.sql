-- Each game's two sides' platoon batting quality and trailing 14-day batting state.
WITH batting_state AS ({{ side_batting_asof }}),
platoon AS ({{ platoon_splits }})
SELECT g.game_id,
       p.home_team_wrc_plus_14d_split, p.home_team_woba_std_split,
       h.team_k_pct_14d AS home_team_k_pct_14d, h.team_iso_14d AS home_team_iso_14d,
       p.away_team_wrc_plus_14d_split, p.away_team_woba_std_split,
       a.team_k_pct_14d AS away_team_k_pct_14d, a.team_iso_14d AS away_team_iso_14d
FROM game_logs g
LEFT JOIN platoon p ON p.game_id = g.game_id
LEFT JOIN batting_state h ON h.game_id = g.game_id AND h.side = 'home'
LEFT JOIN batting_state a ON a.game_id = g.game_id AND a.side = 'away'
