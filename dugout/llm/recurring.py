"""Steps shared by the removals of recurring text: recurring anchors, and ranges to take out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import scan
from dugout.llm.packing import Packing, Sender, bucket_count

_ANCHORS = Packing({"key": "u6"}, {"doc": "i8"})
_RANGES = Packing({"start": "i4", "stop": "i4"}, {"doc": "i8"})
#: Ranges to take out, packed by the bucket of their document.
RANGES = _RANGES.schema
_KEY_BITS = np.uint64((1 << 48) - 1)


def groups(values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def recurring_anchors(documents: DataFrame, anchors_of: Callable) -> DataFrame:
    """Anchors that stand in two documents or more: ``doc_id, keys`` for each that has any.

    ``anchors_of(texts)`` returns the text index and the key of each anchor, by text. Of each key,
    the low 48 bits count; a chance match only brings up text that is then compared in full.
    """
    buckets = bucket_count(documents.sparkSession)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(_ANCHORS, buckets)
        for part in scan.texts(batches):
            doc, key = anchors_of(part)
            yield from sender.add((key & _KEY_BITS).astype(np.int64), doc, {"key": key}, {"doc": part.rows.column(0).to_numpy()})
        yield from sender.flush()

    def match(rows: pa.Table) -> pa.Table:
        got = _ANCHORS.unpack(rows)
        order = np.argsort(got["key"])
        first = groups(got["key"][order])
        doc = got["doc"][order]
        low, high = (of.reduceat(doc, first) for of in (np.minimum, np.maximum))
        order = order[np.repeat(low < high, np.diff(np.append(first, len(order))))]
        order = order[np.argsort(got["doc"][order], kind="stable")]
        doc, key = got["doc"][order], got["key"][order].astype(np.int64)
        first = groups(doc)
        keys = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)).astype(np.int32)), pa.array(key))
        return pa.table({"doc_id": doc[first], "keys": keys})

    sent = documents.select("doc_id", "text").mapInArrow(send, _ANCHORS.schema)
    found = sent.groupBy("bucket").applyInArrow(match, "doc_id long, keys array<long>")
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("keys")).alias("keys"))


def is_recurring(doc: np.ndarray, key: np.ndarray, keys: pa.ListArray) -> np.ndarray:
    """Whether each key is listed for its text; ``keys`` has a list (or null) per text."""
    count = keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    listed = keys.flatten().to_numpy(zero_copy_only=False).astype(np.uint64)
    owner = np.repeat(np.arange(len(keys), dtype=np.uint64), count)
    tag = lambda of, k: k & _KEY_BITS | of.astype(np.uint64) << np.uint64(48)
    return np.isin(tag(doc, key), tag(owner, listed))


def repeats_of_earlier(doc: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Flags of the windows that a document with a smaller id has too."""
    order = np.argsort(window)
    first = groups(window[order])
    if not len(first):
        return np.empty(0, bool)
    earliest = np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.append(first, len(order))))
    out = np.empty(len(doc), bool)
    out[order] = earliest < doc[order]
    return out


def joined(doc: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``size`` at the given places, joined where they overlap: document, start, stop."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order].astype(np.int64)
    new = np.append(True, (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + size))[: len(doc)]
    first = np.flatnonzero(new)
    return doc[first], at[first], at[np.append(first[1:], len(at))[: len(first)] - 1] + size


def packed_ranges(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, buckets: int) -> pa.Table:
    """The ranges as ``RANGES``, in a row per bucket at most, however many documents have some."""
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    first = groups(doc)
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(doc))))
    bucket = (scan.mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    packed = _RANGES.pack(bucket, owner, {"start": start[order], "stop": stop[order]}, {"doc": doc[first]})
    return pa.Table.from_batches([packed])


def listed_ranges(rows: pa.Table) -> pa.Table:
    """One row per document with the lists of its packed ranges, joined."""
    got = _RANGES.unpack(rows)
    order = np.lexsort((got["start"], got["doc"]))
    doc, start, stop = (got[k][order].astype(np.int64) for k in ("doc", "start", "stop"))
    base = np.cumsum(np.append(False, doc[1:] != doc[:-1])[: len(doc)]) << 32  # sets documents apart
    reach = np.maximum.accumulate(base + stop)
    new = np.flatnonzero(np.append(True, base[1:] + start[1:] > reach[:-1])[: len(doc)])
    doc, start, stop = doc[new], start[new], (reach - base)[np.append(new[1:], len(doc))[: len(new)] - 1]
    first = groups(doc)
    offset = pa.array(np.append(first, len(doc)).astype(np.int32))
    listed = (pa.ListArray.from_arrays(offset, pa.array(x.astype(np.int32))) for x in (start, stop))
    return pa.table(dict(zip(("doc_id", "start", "stop"), [doc[first], *listed])))


def ranges_by_document(found: DataFrame) -> DataFrame:
    """``doc_id, start, stop`` for each document that has ranges in the rows of ``RANGES``."""
    return found.groupBy("bucket").applyInArrow(listed_ranges, "doc_id long, start array<int>, stop array<int>")


def text_marks(texts: DataFrame) -> DataFrame:
    """``doc_id, mark, mixed`` for each id: a mark that only equal texts share, and whether its rows differ in text."""
    mark = F.struct(F.xxhash64("text").alias("long"), F.hash("text").alias("short"), F.octet_length("text").alias("size"))
    ids = texts.select("doc_id", mark.alias("mark")).groupBy("doc_id").agg(F.min("mark").alias("mark"), F.max("mark").alias("last"))
    return ids.select("doc_id", "mark", (~F.col("mark").eqNullSafe(F.col("last"))).alias("mixed"))


def later_copies(marks: DataFrame, size: int) -> DataFrame:
    """``doc_id, size`` of each text of at least ``size`` bytes that a smaller id has as a whole."""
    marks = marks.filter(~F.col("mixed") & (F.col("mark.size") >= size)).select("doc_id", "mark")
    first = marks.groupBy("mark").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return marks.join(first, "mark").filter("doc_id > first").select("doc_id", F.col("mark.size").alias("size"))


def with_ranges(texts: DataFrame, found: DataFrame, marks: DataFrame) -> DataFrame:
    """All ``texts(doc_id, text)`` with the ranges found in them, a row per id (null where none).

    Where rows share an id but not their text, nobody can tell whose ranges they are: there are none.
    """
    found = found.join(marks.filter("mixed"), "doc_id", "left_anti")
    return texts.join(found.select("doc_id", "start", "stop"), "doc_id", "left")


def flags(part: scan.Texts, base: np.ndarray, size: int) -> np.ndarray:
    """Flags of the positions that a slice's ranges cover; text ``i`` begins at ``base[i]``."""
    start, stop = part.rows.column(2), part.rows.column(3)
    shift = np.repeat(base, start.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return scan.cover(*(x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + shift for x in (start, stop)), size)
