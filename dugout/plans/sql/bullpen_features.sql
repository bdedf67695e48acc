-- Each game's two sides' bullpen workload, bullpen FIP and closer availability, by
-- exact (team, season, date): 0 pitches and null FIP on days without relief work.
WITH pitches AS ({{ bullpen_pitch_count_3d }}),
fip AS ({{ bullpen_fip_14d }}),
closer AS ({{ closer_unavailable }})
SELECT g.game_id,
       COALESCE(hp.bullpen_pitch_count_3d, 0) AS home_bullpen_pitch_count_3d,
       hf.bullpen_xfip_14d AS home_bullpen_xfip_14d,
       CAST(hc.closer_unavailable AS INTEGER) AS home_closer_unavailable,
       COALESCE(ap.bullpen_pitch_count_3d, 0) AS away_bullpen_pitch_count_3d,
       af.bullpen_xfip_14d AS away_bullpen_xfip_14d,
       CAST(ac.closer_unavailable AS INTEGER) AS away_closer_unavailable
FROM game_logs g
LEFT JOIN pitches hp ON hp.team = g.home_team AND hp.season = g.season AND hp.game_date = g.game_date
LEFT JOIN fip hf ON hf.team = g.home_team AND hf.season = g.season AND hf.game_date = g.game_date
LEFT JOIN closer hc ON hc.game_id = g.game_id AND hc.side = 'home'
LEFT JOIN pitches ap ON ap.team = g.away_team AND ap.season = g.season AND ap.game_date = g.game_date
LEFT JOIN fip af ON af.team = g.away_team AND af.season = g.season AND af.game_date = g.game_date
LEFT JOIN closer ac ON ac.game_id = g.game_id AND ac.side = 'away'
