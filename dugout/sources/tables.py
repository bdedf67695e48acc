"""Reading and writing the season-partitioned Parquet tables.

A table lives at `<root>/<name>.parquet`, either as one file or as a directory
partitioned by `season`.  Reads always apply the declared schema.  Writes replace
only the seasons they touch (dynamic partition overwrite), whose old files stay until all new
ones are written, so a plan never overwrites files it is still reading.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout import schemas
from dugout.operators.reshape import LANDED, upsert


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a table with its declared schema and column order (a season-partitioned
    directory would otherwise list `season` last).  Only an absent path reads as an
    empty, typed table; any other error is raised."""
    schema = schema or schemas.table_schema(name)
    try:
        rows = spark.read.schema(schema).parquet(table_path(root, name))
        return rows.select(*schema.fieldNames())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            # Known to be empty when a query is planned, so joins and merges with it cost nothing.
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
            return spark.range(0).select(*nothing).limit(0)
        raise


def _shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.  Where the session names none (a local test
    session), a local one is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        import tempfile

        root = tempfile.mkdtemp(prefix="dugout-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new directory name for one run's outputs under the shared checkpoint folder."""
    return f"{_shared_root(spark)}/dugout-{label}-{uuid.uuid4().hex[:12]}"


def kept_dir(spark: SparkSession, label: str, root: str) -> str:
    """The directory in which all runs over the tables of `root` keep something in common."""
    return f"{_shared_root(spark)}/dugout-{label}-of-{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder, so that no later step computes them again."""
    _shared_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(_shared_root(df.sparkSession))
    return df.checkpoint()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory this run created itself (a staging copy)."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def _files(spark: SparkSession, folder: str) -> set[str]:
    """The names of the files in a folder, none if it doesn't exist."""
    p, fs = _hadoop_path(spark, folder)
    return {f.getPath().getName() for f in fs.listStatus(p)} if fs.exists(p) else set()


def write_seasons(
    spark: SparkSession, df: DataFrame, root: str, name: str, seasons: set[int | None] = frozenset()
) -> None:
    """Replace the seasons present in `df` in the table, leaving other seasons untouched.
    Of `seasons`, those that `df` has no row of are left empty.

    `df` may read the table itself: Spark moves the new files of the touched season partitions
    into place only once all of them are written.  No shuffle is added: each task writes its
    own files per season, sorted by date so Parquet row-group statistics prune date filters."""
    path = table_path(root, name)
    ordered = df.sortWithinPartitions("season", *(
        ["game_date"] if "game_date" in df.columns else []
    ))
    folders = [f"{path}/season={'__HIVE_DEFAULT_PARTITION__' if s is None else s}" for s in seasons]
    before = [_files(spark, folder) for folder in folders]
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )
    # Every write names its files anew, so a season that kept its files got no row.
    for folder, old in zip(folders, before):
        if old and _files(spark, folder) == old:
            schema = T.StructType([f for f in df.schema.fields if f.name != "season"])
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)


def upsert_table(
    spark: SparkSession,
    root: str,
    name: str,
    incoming: DataFrame,
    keys: Sequence[str],
    schema: T.StructType | None = None,
) -> None:
    """Merge `incoming` into the table by `keys`, new rows winning, rewriting only the
    seasons that hold an incoming row or an old row of an incoming key."""
    schema = schema or schemas.table_schema(name)
    existing = read_table(spark, root, name, schema)
    landed = [LANDED] if LANDED in incoming.columns else []
    incoming = incoming.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *landed).persist()
    moved = existing.join(incoming.select(*keys).distinct(), list(keys), "left_semi")
    touched = incoming.select("season").union(moved.select("season")).distinct().persist()
    merged = upsert(existing.join(touched, "season", "left_semi"), incoming, keys)
    left = {r["season"] for r in touched.collect()}
    write_seasons(spark, merged, root, name, left)
    touched.unpersist()
    incoming.unpersist()


def replace_season_snapshot(
    spark: SparkSession, root: str, name: str, snapshot: DataFrame, schema: T.StructType
) -> bool:
    """Replace the seasons of a provider snapshot.  An empty snapshot leaves the old
    data in place and returns False."""
    if snapshot.isEmpty():
        return False
    write_seasons(spark, snapshot.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), root, name)
    return True


def replace_whole_table(
    spark: SparkSession, root: str, name: str, df: DataFrame, schema: T.StructType
) -> bool:
    """Replace an unpartitioned table; an empty input keeps the old table."""
    if df.isEmpty():
        return False
    path = table_path(root, name)
    staging = f"{path}_staging_{uuid.uuid4().hex}"
    df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode(
        "overwrite"
    ).parquet(staging)
    spark.read.schema(schema).parquet(staging).write.mode("overwrite").parquet(path)
    remove_own_dir(spark, staging)
    return True


SEASON_TABLES = ["game_logs", "pitcher_game_logs", "team_batting", "schedules"]


def scan_season_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and season of the four stored game tables, repeats included.
    Absent tables contribute nothing."""
    counts = [
        read_table(spark, root, name)
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "season", "rows")
        for name in SEASON_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
