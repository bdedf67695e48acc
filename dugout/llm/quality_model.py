"""Quality classifier: a kernel ridge model on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel. Each partition sums its part of the normal
equations, by fold, so that leaving a fold out is a subtraction; the scores of left-out rows then
fit an isotonic curve from score to probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import scan
from dugout.llm.packing import checkpointed
from dugout.llm.text_measures import measures, per_text

STATISTICS = 12
FEATURES = 256
FOLDS = 4
RIDGE = 1.0
#: About this many labelled rows are used for fitting, chosen by a hash of their id.
FIT_ROWS = 400_000
_BINS = 2000


def _statistics(part: scan.Texts) -> np.ndarray:
    """One row of numbers per text, each free of the text's length but the first."""
    word = scan.words(part)
    found = measures(part, word)
    n, chars = found["n_words"], found["word_chars"]
    data = part.data
    per_word, per_char = 1 / np.maximum(n, 1), 1 / np.maximum(chars, 1)
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    mark = (data > 32) & (data < 127) & ~upper & ~digit & ~((data >= 97) & (data <= 122))
    follows = (word.hash[1:] == word.hash[:-1]) & (word.doc[1:] == word.doc[:-1])
    line_ends = per_text(part, data == 10) + 1
    columns = [
        np.log1p(n) / 4,
        chars * per_word / 8,
        np.sqrt(found["n_symbols"] * per_char),
        np.sqrt(per_text(part, upper) * per_char),
        np.sqrt(per_text(part, digit) * per_char),
        np.sqrt(per_text(part, mark) * per_char),
        np.sqrt(per_text(part, data == 33) * per_char),
        np.sqrt(per_text(part, data == 124) * per_char),
        np.sqrt(np.bincount(word.doc[1:][follows], minlength=len(n)) * per_word),
        np.sqrt(found["n_repeat_words"] * per_word),
        np.sqrt(found["n_dup_lines"] / line_ends),
        np.log1p(n / line_ends) / 4,
    ]
    return np.stack(columns, 1)


def document_statistics(documents: DataFrame, *numbers: str) -> DataFrame:
    """``doc_id, x`` for every row of ``documents(doc_id, text)``, and its columns ``numbers``."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in scan.texts(batches):
            x = _statistics(part)
            offset = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
            listed = pa.ListArray.from_arrays(offset, pa.array(x.ravel()))
            columns = [part.rows.column(0), listed, *part.rows.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "x", *numbers])

    schema = ", ".join(["doc_id long, x array<double>", *(f"`{x}` long" for x in numbers)])
    return documents.select("doc_id", "text", *numbers).mapInArrow(measure, schema)


class QualityModel(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        return _fourier(x, self.mean, self.spread) @ self.weights

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability; a small share of the plain score orders rows on flat steps."""
        raw = self.raw(x)
        return np.clip(0.99 * np.interp(raw, self.scores, self.probabilities) + 0.01 * np.clip(raw, 0, 1), 0, 1)


def _fourier(x: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(7)
    width = len(mean)
    frequency = rng.normal(size=(width, FEATURES)) / np.sqrt(width)
    angle = ((x - mean) / spread) @ frequency + rng.uniform(0, 2 * np.pi, FEATURES)
    return np.column_stack([np.cos(angle) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def isotonic(score: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing rates by pooling neighbours, as the points of a curve; scores ascend."""
    pools: list[list[float]] = []
    for s, p, t in zip(score, positive, total):
        pools.append([s * t, p, t])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([s / t for s, _, t in pools]), np.array([p / t for _, p, t in pools])


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``labelled(doc_id, x, quality)``; rows with a null label are ignored.

    Above ``FIT_ROWS`` rows, an even share of them by hash is used.
    """
    labelled = labelled.filter("quality is not null")
    share = min(1.0, FIT_ROWS / max(labelled.count(), 1))
    labelled = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = labelled.select("x", F.col("quality").cast("double"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).alias("fold"))
    labelled = checkpointed(labelled.coalesce(32))
    sums = [f(F.col("x")[i]) for i in range(STATISTICS) for f in (F.avg, F.stddev_pop)]
    seen = np.array([v or 0.0 for v in labelled.agg(*sums).head()])
    mean, spread = seen[::2], np.maximum(seen[1::2], 1e-3)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            y, fold = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            z = _fourier(_matrix(batch.column(0)), mean, spread)
            for k in range(FOLDS):
                own = fold == k
                total[k] += z[own].T @ np.column_stack([z[own], y[own]])
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for row in labelled.mapInArrow(add_up, "sums binary").toLocalIterator():
        total += np.frombuffer(row["sums"]).reshape(total.shape)
    solve = lambda t: np.linalg.solve(t[:, :-1] + RIDGE * np.eye(FEATURES + 1), t[:, -1])
    weights = np.stack([solve(total.sum(0) - total[k]) for k in range(FOLDS)])

    def left_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = _fourier(_matrix(batch.column(0)), mean, spread)
            score = np.einsum("ij,ij->i", z, weights[batch.column(2).to_numpy()])
            binned = np.clip(np.round(score * _BINS / 2), -_BINS, _BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(binned), batch.column(1)], names=["bin", "quality"])

    binned = labelled.mapInArrow(left_out, "bin long, quality double")
    binned = binned.groupBy("bin").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if binned.empty:
        return QualityModel(mean, spread, solve(total.sum(0)), np.zeros(1), np.full(1, 0.5))
    curve = isotonic(binned["bin"].to_numpy() * 2 / _BINS, binned["good"].to_numpy(), binned["n"].to_numpy())
    return QualityModel(mean, spread, solve(total.sum(0)), *curve)


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.7, row: str | None = None) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents(doc_id, text)``.

    ``labels(doc_id, quality)`` marks good texts with 1 and bad ones with 0. A quarter of the ids,
    those whose text has a CRC-32 of 2 modulo 4, is held out from fitting. Only statistics of the
    text enter a score. Null and empty texts have statistics of zero and get a score like all
    others; without any label, all scores lie near one half. A null ``doc_id`` has no label and is not
    held out. ``row`` names a column of whole numbers to return too, which tells rows with the same
    ``doc_id`` apart. Other columns are ignored.
    """
    numbers = [row] if row else []
    measured = checkpointed(document_statistics(documents, *numbers))
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    measured = measured.withColumn("held_out", F.coalesce(remainder == 2, F.lit(False)))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = fit_quality(measured.filter("not held_out").join(known, "doc_id"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = model.probability(_matrix(batch.column(1)))
                columns = [batch.column(0), batch.column(2), pa.array(found), pa.array((found >= threshold).astype(np.int32))]
                names = ["doc_id", "held_out", "score", "predicted", *numbers]
                yield pa.RecordBatch.from_arrays(columns + batch.columns[3:], names=names)

    schema = ", ".join(["doc_id long, held_out boolean, score double, predicted int", *(f"`{x}` long" for x in numbers)])
    return measured.select("doc_id", "x", "held_out", *numbers).mapInArrow(score, schema)
