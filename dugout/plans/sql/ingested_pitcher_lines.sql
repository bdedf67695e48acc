-- The stored pitcher table after upserting the landed box scores: per (pitcher, game)
-- the newly flattened line when there is one, otherwise the stored line; among
-- several candidates of one source the greatest row (by its columns in table order)
-- is kept, so exact repeats collapse.
WITH candidates AS (
    SELECT *, 1 AS _new FROM ({{ box_pitcher_lines }})
    UNION ALL
    SELECT *, 0 AS _new FROM pitcher_game_logs)
SELECT pitcher_id, game_id, game_date, season, team, role, handedness, is_closer,
       innings_pitched, strikeouts, walks, earned_runs, hits_allowed, home_runs_allowed,
       pitches, batters_faced
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY pitcher_id, game_id
    ORDER BY _new DESC, game_date DESC NULLS LAST, season DESC NULLS LAST,
             team DESC NULLS LAST, role DESC NULLS LAST, handedness DESC NULLS LAST,
             is_closer DESC NULLS LAST, innings_pitched DESC NULLS LAST,
             strikeouts DESC NULLS LAST, walks DESC NULLS LAST, earned_runs DESC NULLS LAST,
             hits_allowed DESC NULLS LAST, home_runs_allowed DESC NULLS LAST,
             pitches DESC NULLS LAST, batters_faced DESC NULLS LAST) = 1
