-- Each side's season split against the opposing starter's hand.
WITH h AS (
    SELECT pitcher_id, season, handedness FROM pitcher_game_logs WHERE role = 'SP'
    QUALIFY row_number() OVER (PARTITION BY pitcher_id, season ORDER BY game_date DESC, game_id DESC) = 1),
hands AS (
    SELECT g.game_id, g.season, g.home_team, g.away_team,
           COALESCE(hh.handedness, 'R') AS home_sp_hand, COALESCE(ah.handedness, 'R') AS away_sp_hand
    FROM game_logs g
    LEFT JOIN h hh ON hh.pitcher_id = g.home_sp_id AND hh.season = g.season
    LEFT JOIN h ah ON ah.pitcher_id = g.away_sp_id AND ah.season = g.season),
s AS (
    SELECT team, season, h.vs_hand, max(COALESCE(wrc_plus, 0.0)) AS wrc_plus, max(COALESCE(woba, 0.0)) AS woba
    FROM batting_export, (VALUES ('L'), ('R')) h(vs_hand) GROUP BY team, season, h.vs_hand)
SELECT x.game_id, hs.wrc_plus AS home_team_wrc_plus_14d_split, hs.woba AS home_team_woba_std_split,
       aws.wrc_plus AS away_team_wrc_plus_14d_split, aws.woba AS away_team_woba_std_split
FROM hands x
LEFT JOIN s hs ON hs.team = x.home_team AND hs.season = x.season AND hs.vs_hand = x.away_sp_hand
LEFT JOIN s aws ON aws.team = x.away_team AND aws.season = x.season AND aws.vs_hand = x.home_sp_hand
