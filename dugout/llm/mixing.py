"""Mixing of sources to target weights with proportionate-fair scheduling.

Each source's documents form blocks. Block ``k`` of a source with weight ``w`` may start at slot
``(k - 1) / w`` and must start before slot ``k / w``; taking the earliest deadline first keeps every
source within one block of its share at any point of the mix. The schedule is worked out block by
block, a number for each, and applied to the documents by a join.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction
from math import ceil, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a source that are numbered in one task.
NUMBERED_TOGETHER = 50_000
#: Blocks of a source whose slots share a row of the schedule.
RUN_BLOCKS = 1024
#: Schedules of up to so many blocks are sent to all tasks; larger ones are joined by shuffling.
SENT_BLOCKS = 1 << 20


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, array]:
    """Slots of each source's blocks, by earliest deadline first.

    Weights enter as exact fractions, so no error adds up. When a source has no block left, the
    others start anew, their weights in proportion. Sources of weight zero wait for all others.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    unit = lcm(*(x.denominator for x in exact.values()))
    slots = {s: array("q") for s in blocks}
    left, slot = {s for s, n in blocks.items() if n}, 0
    while left:
        share = {s: int(exact[s] * unit) for s in left if exact[s]} or dict.fromkeys(left, 1)
        total, start = sum(share.values()), slot
        waiting = [(0, s, 1) for s in sorted(share)]
        ready: list[tuple[int, str, int]] = []
        while share.keys() <= left:
            while waiting and waiting[0][0] <= slot - start:
                _, source, k = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-k * total // share[source]), source, k))
            _, source, k = heapq.heappop(ready)
            slots[source].append(slot)
            slot += 1
            heapq.heappush(waiting, (k * total // share[source], source, k + 1))
            if len(slots[source]) == blocks[source]:
                left.remove(source)
    return slots


def _slot_table(slots: dict[str, array]) -> pa.Table:
    """``of, run, slots``: the slots of each source's blocks, ``RUN_BLOCKS`` to a row."""
    runs = [(s, at, own[at : at + RUN_BLOCKS]) for s, own in slots.items() for at in range(0, len(own), RUN_BLOCKS)]
    offset = np.concatenate([[0], np.cumsum([len(x) for _, _, x in runs])]).astype(np.int32)
    listed = pa.array(np.concatenate([np.empty(0, np.int64), *(np.frombuffer(x, np.int64) for _, _, x in runs)]))
    return pa.table({
        "of": pa.array([s for s, _, _ in runs], pa.string()),
        "run": pa.array([at // RUN_BLOCKS for _, at, _ in runs], pa.int64()),
        "slots": pa.ListArray.from_arrays(pa.array(offset), listed),
    })


def mix_sources(
    documents: DataFrame, weights: dict[str, float] | None = None, block: int = 64, evenness: float = 0.5
) -> DataFrame:
    """``doc_id, source, slot, place`` for every row of ``documents(doc_id, source)``.

    Sorting by ``slot, place`` gives the mix: ``slot`` is the place of the document's block,
    ``place`` its place in the block. Without ``weights``, a source of ``n`` documents weighs
    ``n ** (1 - evenness)``; a source missing from ``weights`` gets the smallest one given. Within a
    source, the order is by a hash of ``doc_id``. No document is left out: when a source runs dry,
    the others go on. Null sources count as the source ``""``. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"))
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    if weights is None:
        weights = {s: n ** (1 - evenness) for s, n in counts.items()}
    least = min(weights.values(), default=1.0)
    blocks = {s: ceil(n / block) for s, n in counts.items()}
    slots = schedule(blocks, {s: weights.get(s, least) for s in counts})
    planned = spark.createDataFrame(_slot_table(slots))
    if sum(blocks.values()) <= SENT_BLOCKS:
        planned = F.broadcast(planned)
    parts = spark.createDataFrame(
        [(s, ceil(n / NUMBERED_TOGETHER)) for s, n in counts.items()], "source string, parts long"
    )

    mixed = F.xxhash64("doc_id")
    rows = rows.join(F.broadcast(parts), "source").withColumn("part", F.pmod(mixed, "parts")).drop("parts")
    size = rows.groupBy("source", "part").count()
    before = F.sum("count").over(Window.partitionBy("source").orderBy("part")) - F.col("count")
    offsets = size.select(F.col("source").alias("s"), F.col("part").alias("p"), before.alias("before"))
    number = F.row_number().over(Window.partitionBy("source", "part").orderBy(mixed, "doc_id")) - 1
    rows = rows.withColumn("number", number).join(offsets, (F.col("source") == F.col("s")) & (F.col("part") == F.col("p")))
    nth = F.col("before") + F.col("number")
    rows = rows.select("doc_id", "source", F.floor(nth / block).alias("block"), (nth % block).alias("place"))
    in_run = (F.col("source") == F.col("of")) & (F.floor(F.col("block") / RUN_BLOCKS) == F.col("run"))
    slot = F.get("slots", (F.col("block") % RUN_BLOCKS).cast("int"))
    return rows.join(planned, in_run).select("doc_id", "source", slot.alias("slot"), "place")
