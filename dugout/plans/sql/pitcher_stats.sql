-- The pitching export under the stored pitcher-stats schema.
SELECT CAST(idfg AS VARCHAR) AS pitcher_id, season, siera, fip, xfip, k_pct, bb_pct
FROM pitching_export
