"""Hard negatives for contrastive training, by exact inner products with coordinate pruning.

Vectors are dealt to shards, and every anchor visits each shard. A shard keeps its vectors in
buckets of similar length, longest first, with the rows of a bucket sorted by each coordinate. The
score that an anchor still needs in a bucket limits the angle to it, and so the range of values
that a match can have in any one coordinate. The rows within the ranges of the anchor's largest
coordinates are the only ones that are multiplied out; a bucket of too short vectors is skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers in a shard, so that a task holds some 60 MB of vectors and lists.
SHARD_VALUES = 1 << 21
#: A bucket ends at so many rows, or after a few where the length has fallen to this share.
BUCKET_ROWS, BUCKET_LEAST, BUCKET_RATIO = 2048, 32, 0.9
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: Allowance for rounding in unit vectors and angles.
ROUNDING = 1e-9
#: Up to here, sums of whole numbers are exact in double precision.
EXACT = 2.0**53

TARGETS = "array<struct<positive_id: long, positive_score: long, low: long, high: long>>"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
ANY_SCORE = (-(1 << 62), 1 << 62)


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, length: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        self.longest = float(length[0])
        self.unit = (rows / np.maximum(length, 1e-300)[:, None]).T.copy()
        self.order = np.argsort(self.unit, axis=1)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=1)

    def feasible(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows that may have an inner product of ``least`` or more with ``anchor``."""
        if least <= 0:
            return slice(None)
        reach = length * self.longest
        if least > reach * (1 + ROUNDING):
            return slice(0)
        angle = math.acos(min(1.0, least / reach))
        unit = anchor / length
        ranges = []
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            own = math.acos(max(-1.0, min(1.0, unit[f])))
            low = math.cos(min(math.pi, own + angle)) - ROUNDING
            high = math.cos(max(0.0, own - angle)) + ROUNDING
            first, last = np.searchsorted(self.sorted[f], (low, high))
            ranges.append((last - first, f, first, last, low, high))
        ranges.sort()
        _, f, first, last, _, _ = ranges[0]
        if last - first > len(self.ids) // 2:
            return slice(None)  # multiplying all is faster than picking most
        rows = self.order[f, first:last]
        for _, f, _, _, low, high in ranges[1:]:
            value = self.unit[f, rows]
            rows = rows[(value >= low) & (value <= high)]
        return rows

    def scores(self, anchor: np.ndarray, length: float, rows: np.ndarray | slice) -> np.ndarray:
        chosen = self.rows[rows]
        if length * self.longest >= EXACT:
            chosen, anchor = chosen.astype(np.longdouble), anchor.astype(np.longdouble)
        return np.clip(chosen @ anchor, *ANY_SCORE).astype(np.int64)


def _buckets(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> list[Bucket]:
    length = np.sqrt((rows * rows).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    ids, labels, rows, length = ids[order], labels[order], rows[order], length[order]
    found, at = [], 0
    while at < len(ids):
        similar = int(np.searchsorted(-length, -length[at] * BUCKET_RATIO, "right"))
        end = min(max(similar, at + BUCKET_LEAST), at + BUCKET_ROWS)
        found.append(Bucket(ids[at:end], labels[at:end], rows[at:end], length[at:end]))
        at = end
    return found


class Best:
    """The first rows of a score range so far: highest scores, then smallest ids."""

    def __init__(self, low: int, high: int, size: int):
        self.low, self.high, self.size = low, high, size
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
            first = np.lexsort((ids, -scores))[: self.size]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.size:
                self.low = int(self.scores[-1])


def _matrix(vectors: pa.ListArray, scale: float) -> np.ndarray:
    """A row of whole numbers for each vector; shorter ones are filled up with zeros."""
    counts = np.asarray(vectors.value_lengths())
    width = int(counts.max(initial=1))
    out = np.zeros((len(counts), width))
    out[np.arange(width) < counts[:, None]] = np.floor(np.asarray(vectors.flatten()) * scale)
    return out


def _width(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))


def _search(dealt: DataFrame, size: int, same_label: bool, scale: float) -> DataFrame:
    """For every target of an anchor, the first ``size`` rows of each shard within its scores."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, buckets = None, [], []
        for batch in batches:
            shards, is_anchor = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            change = np.flatnonzero(np.diff(shards) | np.diff(is_anchor)) + 1
            for first, last in zip([0, *change], [*change, len(shards)]):
                rows = batch.slice(first, last - first)
                if shards[first] != shard:
                    shard, parts, buckets = shards[first], [], []
                if not is_anchor[first]:
                    parts.append((*(np.asarray(rows.column(i)) for i in (2, 3)), _matrix(rows.column(4), scale)))
                    continue
                if parts:
                    width = max(x[2].shape[1] for x in parts)
                    ids, labels = (np.concatenate([x[i] for x in parts]) for i in (0, 1))
                    vectors = np.concatenate([_width(x[2], width) for x in parts])
                    new = np.append(True, ids[1:] != ids[:-1])
                    parts, buckets = [], _buckets(ids[new], labels[new], vectors[new])
                if buckets:
                    yield visit(buckets, rows)

    def visit(buckets: list[Bucket], anchors: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        vectors = _matrix(anchors.column(4), scale)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        vectors = _width(vectors, buckets[0].rows.shape[1])
        for anchor_id, label, vector, length, targets in zip(
            anchors.column(2).to_pylist(), anchors.column(3).to_pylist(), vectors, lengths, anchors.column(5).to_pylist()
        ):
            best = [Best(x["low"], x["high"], size) for x in targets]
            for bucket in buckets:
                rows = bucket.feasible(vector, float(length), min(x.low for x in best))
                scores = bucket.scores(vector, float(length), rows)
                ids, labels = bucket.ids[rows], bucket.labels[rows]
                fits = (labels == label) == same_label
                fits &= ids != anchor_id
                for x in best:
                    x.add(ids[fits], scores[fits])
            for target, x in zip(targets, best):
                known = anchor_id, target["positive_id"], target["positive_score"]
                out += [(*known, i, s) for i, s in zip(x.ids.tolist(), x.scores.tolist())]
        columns = zip(*out) if out else [[]] * 5
        names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=names)

    return dealt.mapInArrow(search, FOUND)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: float = 256.0,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, label, embedding``; ``is_anchor`` picks the anchors. Components
    become ``floor(scale * x)`` and scores are their inner products, so that they are whole numbers
    and equal everywhere. An anchor's positives are its ``positives`` highest-scoring other rows of
    the same label. Its negatives for each are the ``negatives`` highest-scoring rows of other
    labels with ``low_percent`` to ``high_percent`` of the positive's score: near enough to teach
    something, not so near that they are probably unlabelled positives. Equal scores rank by
    ``vec_id``. Fewer are returned where fewer exist.

    Rows with a null ``vec_id``, label, vector or component, or a component that isn't finite, take
    no part. Rows that repeat a ``vec_id`` count as one, the smallest by label and vector. Shorter
    vectors count as filled up with zeros. Other columns are ignored.
    """
    value = F.col("embedding").cast("array<double>")
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), value.alias("vector"), is_anchor.alias("is_anchor")
    ).filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
    anchors = rows.filter("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select("vec_id", "row.*")

    spark = embeddings.sparkSession
    values = rows.agg(F.sum(F.size("vector"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, math.ceil(values / SHARD_VALUES))

    def search(targets: DataFrame, size: int, same_label: bool) -> DataFrame:
        names = ["shard", "searches", "vec_id", "label", "vector", "targets"]
        own_shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
        held = rows.select(own_shard, F.lit(0), "vec_id", "label", "vector", F.lit(None).cast(TARGETS)).toDF(*names)
        every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        sent = targets.select(every_shard, F.lit(1), "vec_id", "label", "vector", "targets").toDF(*names)
        dealt = held.union(sent).repartitionById(shards, F.col("shard"))
        dealt = dealt.sortWithinPartitions("shard", "searches", "vec_id", "label", "vector")
        first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        found = _search(dealt, size, same_label, scale).withColumn("rank", F.row_number().over(first))
        return found.filter(F.col("rank") <= size)

    any_score = F.array(F.struct(F.lit(0), F.lit(0), *map(F.lit, ANY_SCORE))).cast(TARGETS)
    nearest = search(anchors.withColumn("targets", any_score), positives, same_label=True)
    below = lambda x: (x - F.pmod(x, F.lit(100))) / 100  # the whole number at or below a hundredth of x
    low, high = -below(F.col("score") * -low_percent), below(F.col("score") * high_percent)
    target = F.struct("vec_id", "score", low, high)
    wanted = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(target).cast(TARGETS).alias("targets"))
    found = search(anchors.join(wanted, "vec_id"), negatives, same_label=False)
    return found.select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
