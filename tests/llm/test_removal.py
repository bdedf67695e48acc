"""Removal of recurring text against a direct search of all windows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import recurring
from dugout.llm.passage_removal import remove_recurring_passages
from dugout.llm.substring_removal import remove_recurring_substrings
from tests.llm.corpora import corpus, frame, words


def low(doc_id):
    return -1 if doc_id is None else doc_id


def covered(units: dict, window: int) -> dict:
    """Flags of the units that a window covers which also starts in an earlier document."""
    first: dict = {}
    for doc, own in units.items():
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, doc), doc, key=low)
    out = {}
    for doc, own in units.items():
        flags = [False] * len(own)
        for i in range(len(own) - window + 1):
            if low(first[tuple(own[i : i + window])]) < low(doc):
                flags[i : i + window] = [True] * window
        out[doc] = flags
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_match_direct_search(spark, seed):
    rows = [*corpus(seed), (None, corpus(seed)[3][1])]
    found = remove_recurring_passages(frame(spark, rows)).collect()
    units = {doc: words(text) for doc, text in rows}
    gone = covered(units, 50)
    expected = {
        doc: (len(own), sum(gone[doc]), " ".join(w for w, x in zip(own, gone[doc]) if not x)) for doc, own in units.items()
    }
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert any(n for _, n, _ in expected.values())


@pytest.mark.parametrize("seed", [3, 4])
def test_substrings_match_direct_search(spark, seed):
    rows = [*corpus(seed, 40), (None, corpus(seed, 40)[3][1])]
    found = remove_recurring_substrings(frame(spark, rows)).collect()
    units = {doc: (text or "").encode() for doc, text in rows}
    gone = covered(units, 50)
    expected = {
        doc: (
            len(own),
            sum(gone[doc]),
            sum(x and not before for x, before in zip(gone[doc], [False, *gone[doc]])),
            bytes(b for b, x in zip(own, gone[doc]) if not x),
        )
        for doc, own in units.items()
    }
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert any(n for _, n, _, _ in expected.values())


@pytest.mark.parametrize("remove", [remove_recurring_passages, remove_recurring_substrings])
def test_repeated_rows_are_one_document_and_empty_tables_stay_empty(spark, remove):
    text = "a passage of words in this text " * 20
    twice = remove(frame(spark, [(5, text), (5, text), (6, None)])).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, twice)) == [(5, 0), (5, 0), (6, 0)]
    assert remove(frame(spark, [(5, text)]).filter(F.lit(False))).count() == 0


@pytest.mark.parametrize("remove", [remove_recurring_passages, remove_recurring_substrings])
def test_two_texts_under_one_id_damage_no_document(spark, remove):
    shared = " ".join(f"shared{i}" for i in range(80))
    long = " ".join(f"long{i}" for i in range(300))
    rows = [(1, shared), (2, f"{long} {shared}"), (2, "short text"), (3, " ".join(f"own{i}" for i in range(300))), (4, shared)]
    found = remove(frame(spark, rows)).select("doc_id", "n_removed").collect()
    removed = sorted((r.doc_id, r.n_removed > 0) for r in found)
    assert removed == [(1, False), (2, False), (2, False), (3, False), (4, True)]


def test_ranges_of_many_documents_travel_in_a_row_per_bucket():
    doc = np.repeat(np.arange(1000) - 3, 3)
    start = np.tile([100, 0, 30], 1000)
    packed = recurring.packed_ranges(doc, start, start + 50, 7)
    assert packed.num_rows == 7
    found = recurring.listed_ranges(packed).to_pylist()
    assert sorted(x["doc_id"] for x in found) == list(range(-3, 997))
    assert all((x["start"], x["stop"]) == ([0, 100], [80, 150]) for x in found)
