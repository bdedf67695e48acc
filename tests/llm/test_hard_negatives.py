"""Hard negatives against scores of all pairs, on small vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import hard_negatives
from dugout.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, shard int, vector string, score string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "v", "s") for r in rows], SCHEMA).repartition(3)


def expected(rows, positives=5, negatives=10):
    usable = {}
    for vec_id, label, vector in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = label, vector
        usable[vec_id] = min(usable.get(vec_id, row), row)
    numbers = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    out = []
    for anchor in (i for i in numbers if i % 10 == 0):
        label, vector = numbers[anchor]
        score = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in numbers.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if numbers[i][0] == label][:positives]:
            top = score[positive]
            fits = [i for i in order if numbers[i][0] != label and 30 * top <= 100 * score[i] <= 90 * top]
            out += [(anchor, positive, n + 1, i, top, score[i]) for n, i in enumerate(fits[:negatives])]
    return sorted(out)


def vectors(seed, count, spread, lengths):
    """Clustered vectors of eighths, so that floats are exact and many scores are equal."""
    rng = random.Random(seed)
    centres = [[rng.randint(-8, 8) / 8 for _ in range(6)] for _ in range(4)]
    return [
        (i, rng.randrange(4), [(x + rng.randint(-spread, spread) / 8) * rng.choice(lengths) for x in rng.choice(centres)])
        for i in range(count)
    ]


@pytest.mark.parametrize("seed, spread, lengths", [(1, 2, [1]), (2, 1, [0.25, 1, 8]), (3, 8, [1, 2])])
def test_matches_all_pairs(spark, monkeypatch, seed, spread, lengths):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 400)
    rows = vectors(seed, 300, spread, lengths)
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = vectors(4, 60, 2, [1])
    rows += [(None, 1, [1.0] * 6), (100, None, [1.0] * 6), (110, 1, None), (120, 1, [1.0, None]), (130, 1, [nan] * 6)]
    rows += [(140, 1, [1.0, inf]), (150, 1, []), (160, 2, [0.0] * 6), (170, 1, [1.0, 1.0]), (180, 1, [1.0] * 9)]
    rows += [(0, 0, [0.5] * 6), (0, 0, [0.5] * 6), (190, 3, [2.0**18] * 6), (200, 2, [2.0**18] * 6)]
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_and_lonely(spark):
    assert mine_hard_negatives(table(spark, vectors(5, 1, 1, [1])), F.lit(True)).count() == 0
    assert mine_hard_negatives(table(spark, vectors(5, 1, 1, [1])).filter("false"), F.lit(True)).count() == 0


def test_ranges_lose_no_match_and_spare_most_rows():
    rng = np.random.default_rng(7)
    rows = np.floor(300 * rng.choice(rng.normal(size=(20, 8)), 2000) + rng.normal(0, 20, (2000, 8)))
    buckets = hard_negatives._buckets(rng.permutation(2000), rng.integers(0, 3, 2000), rows)
    anchor, visited = rows[5], 0
    length = float((anchor @ anchor) ** 0.5)
    for bucket in buckets:
        picked = set(bucket.ids[bucket.feasible(anchor, length, 0.8 * length**2)])
        assert set(bucket.ids[bucket.rows @ anchor >= 0.8 * length**2]) <= picked
        visited += len(picked)
    assert visited < 1000  # of 2000 rows
