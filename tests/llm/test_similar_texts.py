"""Groups of similar texts against a comparison of all pairs."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm.components import components
from dugout.llm.ngram_join import linked_groups, similar_text_groups
from tests.llm.corpora import corpus, frame, words


def shingles(text: str | None, size: int = 5) -> frozenset:
    own = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return frozenset(tuple(own[i : i + size]) for i in range(max(len(own) - size + 1, min(len(own), 1))))


def grouped(sets: dict) -> dict:
    low = {doc: doc for doc in sets}

    def root(doc):
        while low[doc] != doc:
            doc = low[doc]
        return doc

    docs = list(sets)
    for i, a in enumerate(docs):
        for b in docs[:i]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)), key=lambda d: (d is not None, d))
                low[y] = x
    return {doc: (len(sets[doc]), root(doc)) for doc in docs}


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_groups_match_all_pairs(spark, seed):
    rows = [*corpus(seed, 120), (None, "a text without an id that nothing else is like"), (3000, "One"), (3001, "one two")]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(frame(spark, rows)).collect()}
    expected = grouped({doc: shingles(text) for doc, text in rows})
    assert found == expected
    assert len({c for _, c in expected.values()}) < len(expected) - 5


def test_chains_at_the_threshold_and_empty_tables(spark):
    base = [f"w{i}" for i in range(84)]  # 80 shingles; each step loses one and gains one
    rows = [(100 - i, " ".join(base[i:] + [f"n{k}" for k in range(i)])) for i in range(12)]
    found = {r.doc_id: r.component_id for r in similar_text_groups(frame(spark, rows)).collect()}
    assert set(found.values()) == {89}
    assert similar_text_groups(frame(spark, rows).filter(F.lit(False))).count() == 0


def test_long_regular_words_stay_apart(spark):
    # Made up: the two words swap a and b throughout, in an order for which many rolling hashes are equal.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate({97: 98, 98: 97})
    rows = [(1, one), (2, other), (3, " ".join([one] * 5 + [other] * 5)), (4, other.upper())]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_text_groups(frame(spark, rows)).collect()}
    assert found == {1: (1, 1), 2: (1, 2), 3: (6, 3), 4: (1, 2)}


def test_linked_groups_find_every_link():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(5, 40))) for _ in range(60)]
    sets += [np.setdiff1d(s, s[:1]) for s in sets[:30]]
    count = np.array([len(s) for s in sets])
    found = linked_groups(np.concatenate(sets), count, count, 80)
    expected = grouped({i: frozenset(s.tolist()) for i, s in enumerate(sets)})
    assert [int(x) for x in found] == [expected[i][1] for i in range(len(sets))]


def test_large_families_of_loosely_similar_sets_take_seconds():
    rng = np.random.default_rng(2)
    sets = []
    for i in range(3000):
        kept = np.flatnonzero(rng.random(400) >= (0.02 if i % 3 else 0.2))
        sets.append(np.concatenate([kept, np.unique(rng.integers(1000, 60_000, 400 - len(kept)))]))
    count = np.array([len(s) for s in sets])
    began = time.process_time()
    found = linked_groups(np.concatenate(sets), count, count, 80)
    assert time.process_time() - began < 20
    assert (found[np.arange(3000) % 3 > 0] == found[1]).all()


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(70)] + [(200, 100), (150, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(71), 0), 100: 100, 150: 100, 200: 100}
