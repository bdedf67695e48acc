"""Quality model: accuracy on held-out rows, calibration and odd rows."""

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from dugout.llm.quality_model import isotonic, score_quality
from tests.llm.corpora import frame


def labelled(n=800):
    """Made-up prose is good; made-up fragments with marks and shouting are bad."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        own = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 200))]
        if not good:
            own = [w.upper() + rng.choice(["!!!", " | ", "", "#1"]) for w in own]
        rows.append((i, " ".join(own)))
        labels.append((i, int(good), None))
    return rows, labels


def test_held_out_rows_are_told_apart(spark):
    rows, labels = labelled()
    odd = [(None, "no id"), (5000, None), (5001, ""), (5002, "long " * 40_000), (5003, "tie"), (5003, "tie")]
    table = spark.createDataFrame([*labels, (None, 1, 0), (7, None, 0), (8, labels[8][1], 0)], "doc_id long, quality int, text int")
    found = score_quality(frame(spark, rows + odd), table).collect()
    assert len(found) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in found}
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    held = [(by_id[i].predicted, good) for i, good, _ in labels if by_id[i].held_out]
    assert len(held) > 100 and np.mean([a == b for a, b in held]) > 0.95


def test_without_labels_or_rows(spark):
    rows, labels = labelled(20)
    table = spark.createDataFrame(labels, "doc_id long, quality int, text int")
    assert {r.predicted for r in score_quality(frame(spark, rows), table.filter(F.lit(False))).collect()} == {0}
    assert score_quality(frame(spark, rows).filter(F.lit(False)), table).count() == 0


def test_isotonic_pools_neighbours_out_of_order():
    score, rate = isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([1, 3, 1, 4]), np.array([4, 4, 4, 4]))
    assert score.tolist() == [0.0, 1.5, 3.0] and rate.tolist() == [0.25, 0.5, 1.0]
