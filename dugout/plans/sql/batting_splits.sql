-- Each team-season export row for both pitcher hands, null metrics as 0.0.
SELECT team, season, h.vs_hand, COALESCE(wrc_plus, 0.0) AS wrc_plus, COALESCE(woba, 0.0) AS woba
FROM batting_export, (VALUES ('L'), ('R')) h(vs_hand)
