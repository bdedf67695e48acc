"""Greedy string tiling against a direct version, and leaks hidden in documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from dugout.llm.contamination import leaked_items, leaking_documents, tiled_words
from tests.llm.corpora import frame


def tiles(a, b, least):
    """Mark the longest unmarked common run, again and again."""
    free, open_, count = [True] * len(a), [True] * len(b), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free[i + n] and open_[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return open_.count(False), count
        free[i : i + n] = open_[j : j + n] = [False] * n
        count += 1


def test_tiling_matches_direct_version():
    rng = np.random.default_rng(5)
    for _ in range(60):
        a, b = (rng.integers(0, 6, rng.integers(0, 50)).astype(np.uint64) for _ in range(2))
        assert tiled_words(a, b, 3) == tiles(a.tolist(), b.tolist(), 3)


def test_reordered_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(6)
    known = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    items = [(i, rng.choices(known, k=40)) for i in range(30)]
    benchmark = spark.createDataFrame(
        [*((i, " ".join(w)) for i, w in items), (30, " ".join(items[0][1])), (31, None), (32, ""), (None, "a b c")], "item_id long, text string"
    ).withColumn("doc_id", F.lit(1))
    clean = [(i, " ".join(rng.choices(known, k=300))) for i in range(40)]
    whole = [(100 + i, " ".join(rng.choices(known, k=50) + own + rng.choices(known, k=50))) for i, own in items]
    turned = [(200 + i, " ".join([*own[20:], *rng.choices(known, k=9), *own[:20]]).upper().replace(" ", ", ")) for i, own in items]
    part = [(300 + i, " ".join(own[:10] + rng.choices(known, k=50))) for i, own in items]
    odd = [(400, None), (401, ""), (402, "a b c"), (403, " ".join(items[3][1] * 3000)), (404, clean[0][1]), (404, clean[0][1])]
    docs = frame(spark, clean + whole + turned + part + odd)
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, benchmark).collect()}
    expected = {(base + i, i) for base in (100, 200) for i in range(30)} | {(100, 30), (200, 30), (403, 3)}
    assert found == expected
    per_doc = {r.doc_id: r.n_items for r in leaking_documents(docs, benchmark).collect()}
    assert per_doc == {d: 2 if d in (100, 200) else 1 for d, _ in expected}
    assert leaked_items(docs, benchmark.filter(F.lit(False))).count() == 0
    assert leaked_items(docs.filter(F.lit(False)), benchmark).count() == 0
