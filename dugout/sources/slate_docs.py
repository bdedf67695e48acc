"""Slate documents: one JSON document `{date, games: [...]}` per game date.

A day's slate is bounded by the number of teams (a team plays at most twice a day),
so gathering one date's games into one document row is safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans.report import SLATE_FIELDS

_GAME = ", ".join(f"{c}: STRING" for c in SLATE_FIELDS)
DOCUMENT_SCHEMA = f"date STRING, games ARRAY<STRUCT<{_GAME}>>, slate_date STRING"


def write_slate_documents(slate: DataFrame, path: str) -> None:
    """Write one document per date under `<path>/slate_date=<date>/`, games in id order."""
    docs = slate.groupBy("game_date").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("game_id").alias("_k"), F.struct(*SLATE_FIELDS).alias("g")))
        ).alias("_games")
    ).select(
        F.col("game_date").alias("date"),
        F.transform("_games", lambda x: x["g"]).alias("games"),
        F.col("game_date").alias("slate_date"),
    )
    docs.repartition("slate_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("slate_date").json(path)


def read_slate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Flatten documents to one row per (date, game); a game listed twice in a document
    keeps its last entry.  Unreadable documents read as no games."""
    docs = (
        spark.read.schema(DOCUMENT_SCHEMA)
        .option("mode", "PERMISSIVE")
        .json(path)
        .where(F.col("games").isNotNull())
    )
    entries = docs.select(
        F.coalesce("date", "slate_date").alias("_date"), F.posexplode("games").alias("_pos", "g")
    )
    last = entries.groupBy("_date", F.col("g.game_id").alias("_gid")).agg(
        F.max_by("g", "_pos").alias("g")
    )
    return last.select(*[F.col(f"g.{c}").alias(c) for c in SLATE_FIELDS])
