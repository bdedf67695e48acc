"""Table I/O: fixed-schema scans, season-partitioned upserts and snapshots, the feature
store and slate documents."""
