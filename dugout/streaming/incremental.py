"""Incremental ingestion as a Structured Streaming job.

Landed payload files arrive under `<landing>/<feed>/batch_id=<yyyymmdd>/` for the
three feeds (schedule rows, probable pitchers, box scores).  One streaming query
reads all three with fixed schemas and, per micro-batch:

1. appends the new landings to raw per-feed tables in the store (partition overwrite
   by batch_id and micro-batch, so a replay rewrites only its own rows, and a landing
   whose files arrive over several runs keeps them all);
2. rebuilds the game tables for the games and dates those landings touch, from every
   landing stored so far, and upserts them (new rows win);
3. notes the touched seasons in the store before it changes them.

The checkpoint makes a restarted query resume after the last committed micro-batch;
since every write is keyed and idempotent, a replayed batch changes nothing.  When
the available landings are processed, weather and feature rows of the touched seasons
are refreshed.  No watermark is used: a late correction must always win.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import schemas
from dugout.plans import loading
from dugout.sources.tables import read_table, table_path, upsert_table

log = logging.getLogger(__name__)

FEEDS = ["game_feed", "probable_feed", "boxscores"]
#: The table that notes which seasons a micro-batch changed, and which notes a refresh has dealt with.
TOUCHED, NOTES = "touched_seasons", "note string, season long, refreshed boolean"


def _game_ids(feed: str, rows: DataFrame) -> DataFrame:
    if feed == "game_feed":
        return rows.select(F.col("game_id").cast("string").alias("game_id"))
    if feed == "boxscores":
        return rows.select("game_id")
    games = rows.select(F.explode("dates").alias("d")).select(F.explode("d.games").alias("g"))
    return games.select(F.col("g.gamePk").cast("string").alias("game_id"))


class IncrementalIngest:
    """Apply landed payloads to the stored game tables as they arrive."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        store: str,
        checkpoint: str,
        venue_feed: DataFrame | None = None,
        observations: DataFrame | None = None,
        feature_inputs=None,
    ):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.store = store
        self.checkpoint = checkpoint
        self.venue_feed = venue_feed
        self.observations = observations
        self.feature_inputs = feature_inputs

    # -------------------------------------------------------------- stream

    def landings(self) -> DataFrame:
        """One stream of (feed, batch_id, payload JSON) over the three feed folders."""
        parts = []
        for feed in FEEDS:
            schema = schemas.table_schema(feed)
            stream = self.spark.readStream.schema(schema).parquet(f"{self.landing}/{feed}")
            payload = F.to_json(F.struct(*[F.col(f.name) for f in schema.fields]))
            parts.append(
                stream.select(F.lit(feed).alias("feed"), F.col("batch_id"), payload.alias("payload"))
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(self) -> None:
        """Process every landing available now, then refresh touched seasons."""
        query = (
            self.landings()
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.refresh()

    # -------------------------------------------------------------- per batch

    def _raw(self, feed: str) -> str:
        return f"landed_{feed}"

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            touched_ids = None
            for feed in FEEDS:
                schema = schemas.table_schema(feed)
                rows = batch.where(F.col("feed") == feed).select(
                    F.from_json("payload", schema).alias("r")
                ).select("r.*")
                (
                    rows.withColumn("epoch", F.lit(epoch_id))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id", "epoch")
                    .parquet(table_path(self.store, self._raw(feed)))
                )
                ids = _game_ids(feed, rows)
                touched_ids = ids if touched_ids is None else touched_ids.unionByName(ids)
            touched_ids = touched_ids.where(F.col("game_id").isNotNull()).distinct().persist()
            self._upsert_touched(touched_ids)
            touched_ids.unpersist()
        finally:
            batch.unpersist()

    def _stored_raw(self, feed: str) -> DataFrame:
        return read_table(self.spark, self.store, self._raw(feed), schemas.table_schema(feed))

    def _upsert_touched(self, touched_ids: DataFrame) -> None:
        feed = self._stored_raw("game_feed")
        feed_ids = feed.withColumn("_gid", F.col("game_id").cast("string"))
        game_rows = feed_ids.join(
            touched_ids.withColumnRenamed("game_id", "_gid"), "_gid", "left_semi"
        ).drop("_gid")
        dates = game_rows.select("game_date").distinct()
        schedule_rows = feed.join(dates, "game_date", "left_semi")
        boxes = self._stored_raw("boxscores").join(touched_ids, "game_id", "left_semi")
        built = loading.built_game_tables(game_rows, self._stored_raw("probable_feed"), boxes)
        built["schedules"] = loading.built_game_tables(
            schedule_rows, self._stored_raw("probable_feed"), boxes.limit(0)
        )["schedules"]
        built["game_logs"] = built["game_logs"].join(touched_ids, "game_id", "left_semi")
        built = {name: rows.persist() for name, rows in built.items()}
        self._note_touched(built.values())
        for name, rows in built.items():
            upsert_table(self.spark, self.store, name, rows, schemas.TABLE_KEYS[name])
            rows.unpersist()

    def _note_touched(self, built: Iterable[DataFrame]) -> None:
        """Store which seasons are about to change, so that a stop before the refresh loses none."""
        seasons = reduce(DataFrame.union, [rows.select("season") for rows in built]).distinct()
        notes = seasons.where("season is not null").select(
            F.lit(uuid.uuid4().hex).alias("note"), "season", F.lit(False).alias("refreshed")
        )
        notes.coalesce(1).write.mode("append").parquet(table_path(self.store, TOUCHED))

    # -------------------------------------------------------------- after

    def refresh(self) -> None:
        """Refresh weather and feature rows of all touched seasons that no run has refreshed yet."""
        notes = read_table(self.spark, self.store, TOUCHED, T.StructType.fromDDL(NOTES))
        waiting = notes.groupBy("note", "season").agg(F.max("refreshed").alias("refreshed")).where("not refreshed")
        waiting = waiting.collect()  # a row per season and micro-batch since the last refresh
        seasons = sorted({r["season"] for r in waiting})
        if not seasons:
            return
        if self.venue_feed is not None and self.observations is not None:
            loading.ingest_weather(
                self.spark, self.store, self.venue_feed, self.observations, seasons
            )
        if self.feature_inputs is not None:
            rows = self.feature_inputs(self.store).where(
                F.year(F.to_date("game_date")).isin(*seasons)
            )
            loading.refresh_features(self.spark, self.store, rows)
        done = self.spark.createDataFrame([(r["note"], r["season"], True) for r in waiting], NOTES)
        done.coalesce(1).write.mode("append").parquet(table_path(self.store, TOUCHED))
