"""Streaming ingestion of landings made up for the test."""

import pytest

from dugout import jobs, schemas
from dugout.sources.feature_store import read_features
from dugout.sources.tables import read_table
from dugout.streaming.incremental import FEEDS, IncrementalIngest


def test_a_landing_in_two_files_over_two_runs_keeps_all_rows(spark, data_dir, tmp_path):
    landing, store = f"{tmp_path}/landing", f"{tmp_path}/store"
    feed = spark.read.parquet(f"{data_dir}/sf0.001/game_feed.parquet")
    fullest = feed.groupBy("batch_id").count().orderBy("count", "batch_id", ascending=False).first()[0]
    one = feed.where(feed.batch_id == fullest).distinct()
    for remainder in (0, 1):
        for name in FEEDS:
            rows = one if name == "game_feed" else spark.createDataFrame([], schemas.table_schema(name))
            part = rows.where(f"pos % 2 = {remainder}").coalesce(1)
            part.write.mode("append").parquet(f"{landing}/{name}")
        IncrementalIngest(spark, landing, store, f"{tmp_path}/checkpoint").run()
    stored = read_table(spark, store, "landed_game_feed", schemas.table_schema("game_feed"))
    assert stored.count() == one.count() > 1


def test_a_stop_before_the_refresh_loses_no_season(spark, data_dir, tmp_path, monkeypatch):
    root, landing, store = f"{data_dir}/sf0.001", f"{tmp_path}/landing", f"{tmp_path}/store"
    for name in FEEDS:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{landing}/{name}")

    def job():
        inputs = lambda store: jobs.compute_game_features(jobs.Inputs(spark, root, store=store))
        return IncrementalIngest(spark, landing, store, f"{tmp_path}/checkpoint", feature_inputs=inputs)

    stopped = job()
    monkeypatch.setattr(stopped, "refresh", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopped.run()
    assert read_features(spark, store).count() == 0
    job().run()  # nothing new has landed
    games = read_table(spark, store, "game_logs").count()
    assert read_features(spark, store).count() == games > 0
    idle = job()
    idle.feature_inputs = lambda store: 1 / 0  # would fail if anything were still waiting
    idle.run()
