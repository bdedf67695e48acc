-- Each batting line with its team's strikeouts over the 14 days before its date.
SELECT r.team, r.game_id, r.game_date, r.season,
       CAST(COALESCE((
           SELECT SUM(o.strikeouts) FROM team_batting o
           WHERE o.team = r.team AND o.season = r.season
             AND CAST(o.game_date AS DATE) BETWEEN CAST(r.game_date AS DATE) - 14
                                              AND CAST(r.game_date AS DATE) - 1), 0) AS BIGINT)
       AS k_sum_14d
FROM team_batting r
