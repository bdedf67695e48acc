"""The feature store: game feature rows in a Parquet table partitioned by season.

Rows are replaced whole by `game_id` (a value that became null is null afterwards),
doubles are kept to six decimal places, and reads of one date prune to its season
partition and, through date-sorted files, to matching row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import schemas
from dugout.functions.scalars import round6
from dugout.plans.ingest import season_of
from dugout.sources.tables import read_table, upsert_table

TABLE = "features"


def stored_form(rows: DataFrame) -> DataFrame:
    """Feature rows as the store keeps them: doubles to six places, plus `season`."""
    schema = schemas.table_schema(TABLE)
    cols = []
    for f in schema.fields:
        if f.name == "season":
            cols.append(season_of(F.col("game_date")).alias("season"))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(round6(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def upsert_features(spark: SparkSession, store: str, rows: DataFrame) -> None:
    upsert_table(spark, store, TABLE, stored_form(rows), schemas.TABLE_KEYS["features"])


def read_features(
    spark: SparkSession, store: str, game_date: str | None = None
) -> DataFrame:
    """All stored rows, or those of one game date (season partition pruned)."""
    rows = read_table(spark, store, TABLE)
    if game_date is not None:
        season = int(game_date[:4])
        rows = rows.where((F.col("season") == season) & (F.col("game_date") == game_date))
    return rows
