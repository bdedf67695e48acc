-- What is missing or unreadable in each completed landed game, by side.
WITH latest AS (
    SELECT DISTINCT ON (game_id) * FROM game_feed ORDER BY game_id, batch_id DESC, pos DESC),
done AS (
    SELECT CAST(game_id AS VARCHAR) AS game_id, game_date, home_score, away_score FROM latest
    WHERE game_type IN ('R', 'F', 'D', 'L', 'W') AND status = 'Final'),
boxes AS (
    SELECT DISTINCT ON (game_id) * FROM boxscores ORDER BY game_id, batch_id DESC, pos DESC),
sides AS (
    SELECT d.game_id, d.game_date, b.game_id IS NOT NULL AS landed, 'home' AS side,
        d.home_score AS score, p.home_sp_id AS starter, b.teamInfo.home.abbreviation AS code,
        b.homeBattingTotals AS t,
        list_filter(b.homePitchers, lambda e: COALESCE(e.personId, 0) <> 0) AS pitchers
    FROM done d LEFT JOIN boxes b USING (game_id) LEFT JOIN ({{ probable_pitcher_ids }}) p USING (game_id)
    UNION ALL
    SELECT d.game_id, d.game_date, b.game_id IS NOT NULL, 'away',
        d.away_score, p.away_sp_id, b.teamInfo.away.abbreviation, b.awayBattingTotals,
        list_filter(b.awayPitchers, lambda e: COALESCE(e.personId, 0) <> 0)
    FROM done d LEFT JOIN boxes b USING (game_id) LEFT JOIN ({{ probable_pitcher_ids }}) p USING (game_id)),
texts AS (
    SELECT *, CASE WHEN t IS NULL THEN [] ELSE [t.ab, t.h, t.hr, t.bb, t.k] END || COALESCE(
        flatten(list_transform(pitchers, lambda e: [e.h, e.er, e.bb, e.k, e.hr, e.p])), []) AS counts,
        COALESCE(list_transform(pitchers, lambda e: e.ip), []) AS innings
    FROM sides),
found AS (
    SELECT game_id, game_date, side, unnest([
        CASE WHEN NOT landed THEN 'no_boxscore' END,
        CASE WHEN score IS NULL THEN 'no_score' END,
        CASE WHEN COALESCE(starter, '') = '' THEN 'no_starter' END,
        CASE WHEN landed AND COALESCE(code, '') = '' THEN 'no_team_code' END,
        CASE WHEN landed AND t IS NULL THEN 'no_totals' END,
        CASE WHEN landed AND COALESCE(len(pitchers), 0) = 0 THEN 'no_pitchers' END,
        CASE WHEN landed AND (
            len(list_filter(counts, lambda x: NOT COALESCE(regexp_full_match(x, '\s*[+-]?[0-9]+\s*'), false))) > 0
            OR len(list_filter(innings, lambda x: NOT COALESCE(regexp_full_match(x, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*'), false))) > 0)
            THEN 'bad_number' END]) AS problem
    FROM texts)
SELECT game_id, problem, CASE WHEN count(*) = 2 THEN 'both' ELSE min(side) END AS side, any_value(game_date) AS game_date
FROM found WHERE problem IS NOT NULL GROUP BY game_id, problem
