"""Scoring and reviewing with a published model, which must not train or look at other games."""

import math

import pytest
from pyspark.sql import functions as F

from dugout import jobs
from dugout.sources.feature_store import read_features



@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def store(spark, folder):
    return jobs._features_store(spark, folder)


@pytest.fixture(scope="module")
def day(spark, store):
    """The last date with stored games."""
    return read_features(spark, store).agg(F.max("game_date")).first()[0]


def test_aligning_computes_the_features_once(spark, folder, day, tmp_path, monkeypatch):
    runs, compute = [], jobs.compute_game_features
    monkeypatch.setattr(jobs, "compute_game_features", lambda *a, **k: runs.append(a) or compute(*a, **k))
    jobs.align_for_scoring(spark, folder, day, model_root=str(tmp_path / "models")).count()
    assert len(runs) == 1


def test_a_daily_rewrite_computes_the_features_once(spark, folder, day, monkeypatch):
    runs, compute = [], jobs.compute_game_features
    monkeypatch.setattr(jobs, "compute_game_features", lambda *a, **k: runs.append(a) or compute(*a, **k))
    games = jobs.feature_store_upsert(spark, folder, day).select("game_id")
    assert len(runs) == 1 and games.count() == games.distinct().count() > 0
