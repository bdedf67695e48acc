"""Jobs that maintain the stored tables: landed payloads to game tables, game weather,
provider snapshots and feature refreshes.  Every write is a keyed upsert or a
season replacement, so rerunning a job over the same input changes nothing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import schemas
from dugout.operators.reshape import keep_last
from dugout.plans import ingest, snapshots, weather
from dugout.sources.feature_store import upsert_features
from dugout.sources.tables import (
    read_table,
    replace_season_snapshot,
    replace_whole_table,
    upsert_table,
    write_seasons,
)

log = logging.getLogger(__name__)

GAME_TABLES = ["game_logs", "schedules", "team_batting", "pitcher_game_logs"]


def import_tables(spark: SparkSession, source: str, store: str, names=GAME_TABLES) -> None:
    """Copy stored tables into a store, one row per key (exact repeats collapse)."""
    for name in names:
        rows = keep_last(read_table(spark, source, name), schemas.TABLE_KEYS[name], [])
        write_seasons(spark, rows, store, name)


def built_game_tables(
    game_feed: DataFrame, probable_feed: DataFrame, boxscores: DataFrame
) -> dict[str, DataFrame]:
    """The four game tables built from landed payloads."""
    boxes = ingest.completed_game_boxscores(game_feed, boxscores)
    return {
        "game_logs": ingest.build_game_logs(game_feed, probable_feed),
        "schedules": ingest.build_team_schedules(game_feed),
        "team_batting": ingest.flatten_team_batting(boxes),
        "pitcher_game_logs": ingest.flatten_pitcher_lines(boxes),
    }


def ingest_landed(
    spark: SparkSession,
    store: str,
    game_feed: DataFrame,
    probable_feed: DataFrame,
    boxscores: DataFrame,
) -> None:
    """Upsert the four game tables from landed payloads of any date range; new rows win
    and every table keeps one row per key.  Season is each row's calendar year."""
    for name, rows in built_game_tables(game_feed, probable_feed, boxscores).items():
        upsert_table(spark, store, name, rows, schemas.TABLE_KEYS[name])


def ingest_weather(
    spark: SparkSession,
    store: str,
    venue_feed: DataFrame,
    observations: DataFrame,
    seasons: list[int] | None = None,
) -> None:
    """Upsert per-game weather for the stored games (of the given seasons)."""
    games = read_table(spark, store, "game_logs")
    if seasons is not None:
        games = games.where(F.col("season").isin(*seasons))
    rows = weather.build_game_weather(games, venue_feed, observations)
    upsert_table(spark, store, "weather", rows, schemas.TABLE_KEYS["weather"])


def ingest_season_snapshots(
    spark: SparkSession,
    store: str,
    pitching_export: DataFrame,
    batting_export: DataFrame,
    park_export: DataFrame,
) -> DataFrame:
    """Replace the provider snapshots, each succeeding or failing on its own: pitcher
    stats and batting splits per season, park factors as a whole.  Returns one status
    row per snapshot; an empty snapshot keeps the old data."""
    def pitcher_stats():
        rows, missing = snapshots.harmonize_pitcher_stats(pitching_export)
        if missing:
            log.warning("pitcher stats written without: %s", ", ".join(missing))
        return replace_season_snapshot(
            spark, store, "pitcher_stats", rows, schemas.table_schema("pitcher_stats")
        )

    def splits():
        return replace_season_snapshot(
            spark, store, "team_batting_splits", snapshots.build_batting_splits(batting_export),
            schemas.table_schema("team_batting_splits"),
        )

    def parks():
        return replace_whole_table(
            spark, store, "park_factors", snapshots.normalize_park_factors(park_export),
            schemas.table_schema("park_factors"),
        )

    status = []
    for name, job in [("pitcher_stats", pitcher_stats), ("team_batting_splits", splits),
                      ("park_factors", parks)]:
        try:
            written = job()
            status.append((name, "replaced" if written else "kept (empty snapshot)", None))
        except Exception as err:  # one provider failing must not stop the others
            log.error("snapshot %s failed: %s", name, err)
            status.append((name, "failed", str(err)))
    return spark.createDataFrame(status, "snapshot string, status string, error string")


def refresh_features(
    spark: SparkSession, store: str, rows: DataFrame, dates: list[str] | None = None
) -> None:
    """Upsert feature rows computed over all history, restricted to `dates` after every
    window has run (all rows when None)."""
    if dates is not None:
        rows = rows.where(F.col("game_date").isin(*dates))
    upsert_features(spark, store, rows)
