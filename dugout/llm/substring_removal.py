"""Removal of byte strings that an earlier document has too, in corpus order of all suffixes.

Each string of ``window`` bytes holds an anchor that its content alone selects. Strings around
anchors that stand in two documents or more are gathered by anchor and sorted with prefix-free
parsing: rolling-hash triggers cut them into phrases, the distinct phrases form a small dictionary,
and the suffix ranks of dictionary and parse combine into the order of all suffixes. Equal strings
then lie side by side. Repetitive text makes a small dictionary, so sorting it stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import recurring, scan
from dugout.llm.packing import binary_cells, binary_values, bucket_count
from dugout.llm.row_ids import with_ids, without_marks

ANCHOR_BYTES = 20
TRIGGER_BYTES = 8
TRIGGER_EVERY = np.uint64(16)

_SEGMENTS = {"doc": "i8", "at": "i4", "length": "i4", "part": "u1", "data": "u1"}
#: Parts of a bucket, by anchor, that are put in order one after another to save memory.
PARTS = 64


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Rank of each row of key columns, from 1; equal rows share a rank."""
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new) + 1
    return out


def _suffix_ranks(rank: np.ndarray, end: np.ndarray, span: int) -> np.ndarray:
    """Ranks of the suffixes that stop at ``end``, from ranks of their first ``span`` elements."""
    at = np.arange(len(rank))
    longest = int((end - at).max(initial=0))
    while span < longest:
        after = at + span
        rest = np.where(after < end, rank[np.minimum(after, len(rank) - 1)], 0)
        rank = _ranks(rank * (len(rank) + 1) + rest)
        span *= 2
    return rank


def corpus_order(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Lexicographic order of the suffixes at places ``at`` of the segments ``start .. end``.

    Segments lie side by side in ``data``, and a suffix stops at the end of its segment.
    """
    trigger = np.zeros(len(data), bool)
    hashes = scan.window_hashes(scan.byte_values(data), TRIGGER_BYTES)
    trigger[: len(hashes)] = hashes % TRIGGER_EVERY == 0
    trigger &= ~scan.cover(np.maximum(end - TRIGGER_BYTES + 1, start), end, len(data))
    trigger[start] = True
    begin = np.flatnonzero(trigger)
    segment_end = end[np.searchsorted(start, begin, "right") - 1]
    stop = np.minimum(np.append(begin[1:], len(data)) + TRIGGER_BYTES, segment_end)

    _, shown, phrase = np.unique(
        scan.range_hashes(scan.byte_values(data), begin, stop), return_index=True, return_inverse=True
    )
    length = (stop - begin)[shown]
    dictionary = data[scan.spread(begin[shown], length)].astype(np.int64) + 1
    word_end = np.cumsum(length)
    own_end = np.repeat(word_end, length)
    place, packed = np.arange(len(dictionary)), np.zeros(len(dictionary), np.int64)
    for k in range(7):  # seven 9-bit symbols fit one number; 0 stands for the end
        next_one = place + k
        packed = packed << 9 | np.where(next_one < own_end, dictionary[np.minimum(next_one, len(dictionary) - 1)], 0)
    suffix = _suffix_ranks(_ranks(packed), own_end, 7)

    whole = suffix[word_end - length][phrase]
    last = np.searchsorted(begin, segment_end)
    parse = _suffix_ranks(_ranks(whole), last, 1)
    of = np.cumsum(trigger)[at] - 1
    after = np.where(of + 1 < last[of], parse[np.minimum(of + 1, len(parse) - 1)], 0)
    head = suffix[(word_end - length)[phrase[of]] + at - begin[of]]
    return np.argsort(head * (len(parse) + 2) + after)


def remove_recurring_substrings(documents: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents(doc_id, text)``.

    A byte of the UTF-8 text goes if any string of ``window`` bytes that covers it also starts in
    a document with a smaller ``doc_id``; strings are judged on the input texts and never cross
    documents. ``kept`` (binary) holds the other bytes; ``n_spans`` counts the removed runs. A
    null text counts as empty; texts shorter than a string stay whole. A null ``doc_id`` is the
    smallest. Repeated rows are one document; rows that share a ``doc_id`` but not their text stay
    whole. Other columns are ignored.
    """
    buckets = bucket_count(documents.sparkSession)
    texts = with_ids(documents, "text")
    reach = window - ANCHOR_BYTES + 1

    def anchor_keys(part: scan.Texts) -> np.ndarray:
        keys = np.full(len(part.data), scan.NO_KEY)
        hashes = scan.window_hashes(scan.byte_values(part.data), ANCHOR_BYTES)
        keys[: len(hashes)] = hashes
        cut = part.offset[1:]
        keys[scan.cover(np.maximum(cut - ANCHOR_BYTES + 1, part.offset[:-1]), cut, len(keys))] = scan.NO_KEY
        return keys

    def anchored(part: scan.Texts) -> tuple[np.ndarray, np.ndarray]:
        keys = anchor_keys(part)
        at = scan.anchors(keys, reach)
        return np.searchsorted(part.offset, at, "right") - 1, keys[at]

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in scan.texts(batches):
            listed = part.rows.column(2)
            if listed.null_count == len(listed) or len(part.data) < window:
                continue
            keys = anchor_keys(part)
            at = scan.anchors(keys, reach)
            doc = np.searchsorted(part.offset, at, "right") - 1
            at = at[recurring.is_recurring(doc, keys[at], listed)]
            known = np.full(len(keys), scan.NO_KEY)
            known[at] = keys[at]
            least = scan.sliding(np.minimum, keys, reach)
            near = (scan.sliding(np.minimum, known, reach) == least) & (least != scan.NO_KEY)
            cut = part.offset[1:]
            near &= ~scan.cover(np.maximum(cut - window + 1, part.offset[:-1]), cut, len(near) + window)[: len(near)]
            near = np.flatnonzero(near)
            if not len(near):
                continue
            new = np.flatnonzero(np.append(True, (np.diff(near) > 1) | (least[near[1:]] != least[near[:-1]])))
            start = near[new]
            length = near[np.append(new[1:], len(near)) - 1] + window - start
            bucket = (least[start] >> np.uint64(1)).astype(np.int64) % buckets
            order = np.argsort(bucket, kind="stable")
            bucket, start, length = bucket[order], start[order], length[order]
            doc = np.searchsorted(part.offset, start, "right") - 1
            count = np.bincount(bucket)
            full = np.flatnonzero(count)
            size = np.bincount(bucket, length)[full].astype(np.int64)
            columns = {"doc": part.rows.column(0).to_numpy()[doc], "at": start - part.offset[doc], "length": length}
            columns["part"] = (least[start] >> np.uint64(40)) % np.uint64(PARTS)
            cells = [binary_cells(v, count[full], _SEGMENTS[k]) for k, v in columns.items()]
            cells.append(binary_cells(part.data[scan.spread(start, length)], size, "u1"))
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *cells], names=["bucket", *_SEGMENTS])

    def repeated(doc: np.ndarray, at: np.ndarray, length: np.ndarray, data: np.ndarray):
        """Ranges of the strings in these segments that an earlier document has too."""
        end = np.cumsum(length)
        start = end - length
        strings = length - window + 1
        place = scan.spread(start, strings)
        owner = np.repeat(np.arange(len(doc)), strings)
        order = corpus_order(data, start, end, place)
        string = scan.window_hashes(scan.byte_values(data), window)[place[order]]
        first = recurring.groups(string)
        ordered = doc[owner[order]]
        earliest = np.repeat(np.minimum.reduceat(ordered, first), np.diff(np.append(first, len(order))))
        gone = order[earliest < ordered]
        return recurring.joined(doc[owner[gone]], (at - start)[owner[gone]] + place[gone], window)

    def compare(rows: pa.Table) -> pa.Table:
        doc, at, length, part, data = (binary_values(rows.column(k), kind) for k, kind in _SEGMENTS.items())
        length = length.astype(np.int64)
        start = np.cumsum(length) - length
        whole = scan.range_hashes(data, start, start + length)
        _, same = np.unique(whole, return_inverse=True)
        earliest = np.full(same.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(earliest, same, doc)
        copy = earliest[same] < doc  # all of its strings stand in the earliest document with this segment
        found = [(doc[copy], at[copy].astype(np.int64), at[copy] + length[copy])]
        for k in np.unique(part[~copy]):
            own = np.flatnonzero((part == k) & ~copy)
            found.append(repeated(doc[own], at[own], length[own], data[scan.spread(start[own], length[own])]))
        return recurring.packed_ranges(*map(np.concatenate, zip(*found)), buckets)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in scan.texts(batches):
            gone = recurring.flags(part, part.offset[:-1], len(part.data))
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[part.offset[1:]] - total[part.offset[:-1]]
            opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
            opens[part.offset[:-1][removed > 0]] |= gone[part.offset[:-1][removed > 0]]
            total = np.concatenate([[0], np.cumsum(opens)])
            spans = total[part.offset[1:]] - total[part.offset[:-1]]
            size = np.diff(part.offset)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column(0), *map(pa.array, (size, removed, spans)), binary_cells(part.data[~gone], size - removed, "u1")],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    marks = recurring.text_marks(texts)
    # Nothing of a later copy is left, and its strings all stand in the first one: only the others are compared.
    copies = recurring.later_copies(marks, window)
    shared = recurring.recurring_anchors(texts.join(copies, "doc_id", "left_anti"), anchored)
    found = texts.join(shared, "doc_id", "left").mapInArrow(gather, "bucket int, doc binary, at binary, length binary, part binary, data binary")
    found = found.groupBy("bucket").applyInArrow(compare, recurring.RANGES)
    found = recurring.ranges_by_document(found).union(copies.select("doc_id", F.array(F.lit(0)), F.array("size")))
    cut = recurring.with_ranges(texts, found, marks).mapInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return without_marks(cut)
