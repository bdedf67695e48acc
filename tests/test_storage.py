"""Stored tables, snapshots, the feature store and slate documents."""

from pathlib import Path

from pyspark.sql import functions as F

from dugout import jobs, schemas
from dugout.plans import loading
from dugout.sources import feature_store
from dugout.sources.slate_docs import read_slate_documents, write_slate_documents
from dugout.sources.tables import read_table, replace_season_snapshot, scan_season_tables, upsert_table


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_absent_table_reads_empty_and_typed(spark, tmp_path):
    df = read_table(spark, str(tmp_path), "game_logs")
    assert df.count() == 0
    assert df.schema == schemas.table_schema("game_logs")
    assert scan_season_tables(spark, str(tmp_path)).count() == 0


def test_season_snapshot_replaces_only_its_season(spark, tmp_path):
    schema = schemas.table_schema("pitcher_stats")
    root = str(tmp_path)
    rows = spark.createDataFrame(
        [("1", 2024, 3.1, None, None, None, None), ("2", 2025, 4.2, None, None, None, None),
         ("2", 2025, 4.2, None, None, None, None)],  # a repeated export row stays repeated
        schema,
    )
    for season in (2024, 2025):
        assert replace_season_snapshot(spark, root, "pitcher_stats", rows.where(F.col("season") == season), schema)
    newer = spark.createDataFrame([("3", 2025, 9.9, None, None, None, None)], schema)
    assert replace_season_snapshot(spark, root, "pitcher_stats", newer, schema)
    assert not replace_season_snapshot(spark, root, "pitcher_stats", rows.limit(0), schema)
    got = sorted_rows(read_table(spark, root, "pitcher_stats").select("pitcher_id", "season"))
    assert got == [("1", 2024), ("3", 2025)]


def test_an_upsert_empties_a_season_that_its_rows_left(spark, tmp_path):
    schema, root, keys = schemas.table_schema("schedules"), str(tmp_path), ["team"]
    row = {"game_date": "d", "venue_name": "v", "venue_tz": ""}

    def upsert(*teams):
        rows = [tuple((row | {"team": t, "season": s})[c] for c in schema.fieldNames()) for t, s in teams]
        upsert_table(spark, root, "schedules", spark.createDataFrame(rows, schema), keys)

    upsert(("A", 2024), ("B", 2025), ("C", 2023))
    old = set((tmp_path / "schedules.parquet" / "season=2023").iterdir())
    upsert(("A", 2025))
    assert sorted_rows(read_table(spark, root, "schedules").select("team", "season")) == [
        ("A", 2025), ("B", 2025), ("C", 2023)
    ]
    assert set((tmp_path / "schedules.parquet" / "season=2023").iterdir()) == old


def test_ingest_range_rerun_changes_nothing(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    store = str(tmp_path / "store")
    loading.import_tables(spark, folder, store)
    first = {}
    for _ in range(2):
        jobs.ingest_range(spark, folder, store)
        snapshot = {t: sorted_rows(read_table(spark, store, t)) for t in loading.GAME_TABLES}
        first = first or snapshot
        assert snapshot == first
    for name in loading.GAME_TABLES:
        keys = schemas.TABLE_KEYS[name]
        table = read_table(spark, store, name)
        assert table.count() == table.select(*keys).distinct().count()


def test_feature_store_replaces_whole_rows(spark, tmp_path):
    store = str(tmp_path)
    cols = schemas.GAME_FEATURE_COLUMNS
    base = spark.createDataFrame(
        [tuple(["1", "2025-07-31"] + [None] * (len(cols) - 2))],
        ", ".join(f"{c} {schemas.table_schema('features')[c].dataType.simpleString()}" for c in cols),
    )
    with_value = base.withColumn("home_sp_fip_30d", F.lit(3.1234567))
    feature_store.upsert_features(spark, store, with_value)
    stored = feature_store.read_features(spark, store).first()
    assert stored["home_sp_fip_30d"] == 3.123457 and stored["season"] == 2025
    feature_store.upsert_features(spark, store, base)
    feature_store.upsert_features(spark, store, base)
    rows = feature_store.read_features(spark, store, "2025-07-31").collect()
    assert len(rows) == 1 and rows[0]["home_sp_fip_30d"] is None
    assert feature_store.read_features(spark, store, "2025-08-01").count() == 0


def test_slate_documents_round_trip_and_unreadable_document(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    slate = jobs.build_slate(spark, folder)
    path = str(tmp_path / "slates")
    write_slate_documents(slate, path)
    bad = Path(path) / "slate_date=2099-01-01"
    bad.mkdir()
    (bad / "part-broken.json").write_text("{not json at all\n")  # a deliberately broken document
    back = read_slate_documents(spark, path)
    assert sorted_rows(back) == sorted_rows(slate)


def test_features_of_some_dates_equal_those_of_all_games(spark, data_dir):
    inputs = jobs.Inputs(spark, f"{data_dir}/sf0.001")
    dates = jobs.daily_dates(inputs.games.agg(F.max("game_date")).first()[0])
    every = jobs.compute_game_features(inputs).where(F.col("game_date").isin(*dates))
    some = sorted_rows(jobs.dated_game_features(inputs, dates))
    assert some and some == sorted_rows(every)
