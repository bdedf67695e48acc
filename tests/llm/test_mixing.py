"""Mixes keep every source near its share at any point, and keep every document."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dugout.llm.mixing import mix_sources, schedule
from tests.llm.corpora import SCHEMA


def test_slots_stay_within_one_block_of_the_exact_share():
    skewed = {"large": 2000.0} | {f"small {i}": 2000**0.5 * (i + 1) / 7 for i in range(20)}
    for weights in ({"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 1e-9}, {str(i): i + 1.0 for i in range(23)}, skewed):
        total, n = sum(map(Fraction, weights.values())), 20_000
        slots = schedule(dict.fromkeys(weights, n), weights)
        assert sorted(x for own in slots.values() for x in own) == list(range(n * len(weights)))
        full = min(own[-1] for own in slots.values())  # from here on, a source is missing
        for source, own in slots.items():
            share = Fraction(weights[source]) / total
            for k, slot in enumerate(own):
                if slot > full:
                    break
                assert abs(k - share * slot) < 1 and abs(k + 1 - share * (slot + 1)) < 1


def test_sources_without_weight_come_last():
    slots = schedule({"a": 3, "b": 2, "c": 0, "d": 1}, {"a": 1, "b": 0, "c": 1, "d": 0})
    assert {s: list(x) for s, x in slots.items()} == {"a": [0, 1, 2], "b": [3, 5], "c": [], "d": [4]}


@pytest.mark.parametrize("weights", [None, {"a": 0.6, "b": 0.4}])
def test_mix_keeps_all_rows_and_follows_weights(spark, weights):
    rows = [(i, "t", "en", "a" if i % 3 else "b", 1, "s", 2, "k") for i in range(3000)]
    rows += [(9000 + i, None, None, None, 1, "s", 2, "k") for i in range(5)] + [(None, None, None, "a", 1, "s", 2, "k")]
    rows += rows[:2]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), weights, block=10).orderBy("slot", "place").collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)
    assert len({(r.slot, r.place) for r in mixed}) == len(rows)
    assert len({(r.slot, r.source) for r in mixed}) == len({r.slot for r in mixed})
    if weights:
        early = Counter(r.source for r in mixed[:1000])
        assert early["a"] / (early["a"] + early["b"]) == pytest.approx(0.6, abs=0.03)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA).filter(F.lit(True))).count() == 0
