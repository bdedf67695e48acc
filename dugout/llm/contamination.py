"""Benchmark decontamination with greedy string tiling.

A document leaks a test item when tiles, common runs of ``tile_words`` words or more, cover enough
of the item. Tiles may stand in any order, so reordered passages count too. Word sequences that a
document shares with an item seed the comparison; only pairs whose seeds could cover enough are
tiled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import scan

#: Bytes of test items sent to all tasks at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 8 << 20

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32
_FILTER_BITS = np.uint64((1 << 22) - 1)


def _plain_words(part: scan.Texts) -> scan.Words:
    """Words without punctuation, A-Z folded."""
    return scan.words(part._replace(data=_PLAIN[part.data]), lower=True)


def _common_runs(text: np.ndarray, item: np.ndarray, free: np.ndarray, open_: np.ndarray, length: int):
    """Maximal runs of ``length`` or more that both have unmarked: (words, place, item place)."""
    for of, flags in ((text, free), (item, open_)):
        if len(of) < length or not flags.any():
            return []
    sides = []
    for of, flags in ((text, free), (item, open_)):
        marked = np.concatenate([[0], np.cumsum(~flags)])
        at = np.flatnonzero(marked[length:] == marked[:-length])
        sides.append((at, scan.window_hashes(of, length)[at]))
    (text_at, text_hash), (item_at, item_hash) = sides
    order = np.argsort(item_hash, kind="stable")
    low, high = (np.searchsorted(item_hash[order], text_hash, side) for side in ("left", "right"))
    found = []
    reached: dict[int, int] = {}
    for i in np.flatnonzero(high > low):
        for j in item_at[order[low[i] : high[i]]]:
            a, b = int(text_at[i]), int(j)
            if reached.get(a - b, -1) > a:  # inside the run found before on this diagonal
                continue
            n = length
            while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and free[a + n] and open_[b + n]:
                n += 1
            reached[a - b] = a + n - length + 1
            found.append((n, a, b))
    return found


def tiled_words(text: np.ndarray, item: np.ndarray, least: int) -> tuple[int, int]:
    """Words of ``item`` covered by tiles, and the number of tiles; both are word hashes.

    The longest common run that no earlier tile touches is marked first, again and again. Search
    lengths halve down to ``least``; at each, rolling hashes find all runs of that length.
    """
    free, open_ = np.ones(len(text), bool), np.ones(len(item), bool)
    length, tiles = max(len(item), least), 0
    while True:
        found = sorted(_common_runs(text, item, free, open_, length), key=lambda run: (-run[0], run[1:]))
        for n, a, b in found:
            if free[a : a + n].all() and open_[b : b + n].all():
                free[a : a + n] = open_[b : b + n] = False
                tiles += 1
        if not found:
            if length == least:
                return int((~open_).sum()), tiles
            length = max(length // 2, least)


class _Items:
    """Test items and an index of their seeds."""

    def __init__(self, rows: list, seed: int):
        batch = pa.record_batch({"text": pa.array([x["text"] for x in rows], pa.string())})
        self.ids, self.words, seeds, owner = [x["item_id"] for x in rows], [], [], []
        first = 0
        for part in scan.texts([batch]):
            word = _plain_words(part)
            for i in range(len(part.rows)):
                own = word.hash[slice(*np.searchsorted(word.doc, [i, i + 1]))]
                self.words.append(own)
                seeds.append(scan.window_hashes(own, seed))
                owner.append(np.full(len(seeds[-1]), first + i))
            first += len(part.rows)
        self.seed, self.owner = np.concatenate(seeds), np.concatenate(owner).astype(np.int64)
        order = np.argsort(self.seed, kind="stable")
        self.seed, self.owner = self.seed[order], self.owner[order]
        self.filter = np.zeros(int(_FILTER_BITS) + 1, bool)
        self.filter[self.seed & _FILTER_BITS] = True


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        block.append(row)
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(documents: DataFrame, benchmark: DataFrame, tile_words: int = 4, coverage: float = 0.6) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for each document that leaks a test item.

    ``coverage`` is the share of the item's words that tiles cover, at least the given one. Words
    ignore case and ASCII punctuation. Items of fewer words than a tile are never found; null and
    empty texts leak nothing. Other columns of ``documents(doc_id, text)`` and
    ``benchmark(item_id, text)`` are ignored.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, coverage double, tiles int"

    def leaks(block: list) -> DataFrame:
        sent = spark.sparkContext.broadcast(_Items(block, tile_words))

        def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = sent.value
            for part in scan.texts(batches):
                word = _plain_words(part)
                seed = scan.window_hashes(word.hash, tile_words)
                at = np.flatnonzero(items.filter[seed & _FILTER_BITS])
                at = at[word.doc[at] == word.doc[at + tile_words - 1]]
                low, high = (np.searchsorted(items.seed, seed[at], side) for side in ("left", "right"))
                met = np.unique(np.repeat(word.doc[at], high - low) * len(items.seed) + scan.spread(low, high - low))
                doc, item = met // len(items.seed), items.owner[met % len(items.seed)]
                pairs, shared = np.unique(np.stack([doc, item], 1), axis=0, return_counts=True)
                found = []
                for (doc, item), n in zip(pairs.tolist(), shared.tolist()):
                    own = items.words[item]
                    if n * tile_words < coverage * len(own):
                        continue
                    text = word.hash[slice(*np.searchsorted(word.doc, [doc, doc + 1]))]
                    covered, tiles = tiled_words(text, own, tile_words)
                    if covered >= coverage * len(own):
                        found.append((part.rows.column(0)[doc].as_py(), items.ids[item], covered / len(own), tiles))
                if found:
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.float64(), pa.int32()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage", "tiles"])

        return documents.select("doc_id", "text").mapInArrow(compare, schema)

    return reduce(DataFrame.union, map(leaks, _blocks(benchmark)), spark.createDataFrame([], schema))


def leaking_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_items, coverage`` of each document that leaks any item, with its best coverage."""
    found = leaked_items(documents, benchmark)
    return found.groupBy("doc_id").agg(F.countDistinct("item_id").alias("n_items"), F.max("coverage").alias("coverage"))
