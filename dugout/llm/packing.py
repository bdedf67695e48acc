"""Exchange of many small integers between tasks, packed into binary rows.

A task that would send millions of (key, document) rows sends one row per bucket instead, whose
columns hold the numbers as bytes. Spark still deals the rows by bucket, so the work spreads
over the cluster and a lost task is simply run again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dugout.sources.tables import work_dir

FLUSH_ITEMS = 1 << 21


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as shuffle partitions, which are sized to the data."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage through the cluster's shared checkpoint folder."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        work_dir(df.sparkSession, "checkpoints")
    return df.checkpoint()


def binary_cells(values: np.ndarray, counts: np.ndarray, kind: str) -> pa.Array:
    """One binary cell per count, holding that many consecutive values."""
    if kind == "u6":
        raw = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
        width = 6
    else:
        raw = np.ascontiguousarray(values.astype(kind))
        width = raw.itemsize
    offset = np.concatenate([[0], np.cumsum(counts * width)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offset), pa.py_buffer(raw)])


def binary_values(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    raw = b"".join(x.as_py() for x in column)
    if kind != "u6":
        return np.frombuffer(raw, kind)
    wide = np.zeros((len(raw) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _join(parts: tuple[dict, ...]) -> dict[str, np.ndarray]:
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


class Packing:
    """Items that belong to owners: each has columns of numbers, named with a numpy kind.

    The kind ``u6`` stores the low 48 bits of an unsigned number.
    """

    def __init__(self, items: dict[str, str], owners: dict[str, str]):
        self.items, self.owners = items, owners
        self.names = [*items, "run", *owners]
        self.schema = "bucket int, " + ", ".join(f"`{x}` binary" for x in self.names)

    def pack(self, bucket: np.ndarray, owner: np.ndarray, items: dict, owners: dict) -> pa.RecordBatch:
        """Rows by bucket. ``owner`` gives each item's place in the ``owners`` columns, ascending."""
        order = np.argsort(bucket.astype(np.uint16), kind="stable")
        b, o = bucket[order], owner[order]
        new = np.ones(len(b), bool)
        new[1:] = (b[1:] != b[:-1]) | (o[1:] != o[:-1])
        first = np.flatnonzero(new)
        n_items, n_runs = np.bincount(b), np.bincount(b[first])
        full = np.flatnonzero(n_items)
        n_items, n_runs = n_items[full], n_runs[full]
        length = np.diff(np.append(first, len(b)))
        columns = [pa.array(full.astype(np.int32))]
        columns += [binary_cells(items[k][order], n_items, kind) for k, kind in self.items.items()]
        columns += [binary_cells(length, n_runs, "u4")]
        columns += [binary_cells(owners[k][o[first]], n_runs, kind) for k, kind in self.owners.items()]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", *self.names])

    def unpack(self, rows: pa.Table) -> dict[str, np.ndarray]:
        """All columns with one value per item; ``nth`` counts an owner's items within a row."""
        run = binary_values(rows.column("run"), "u4").astype(np.int64)
        out = {k: binary_values(rows.column(k), kind) for k, kind in self.items.items()}
        out["nth"] = np.arange(int(run.sum())) - np.repeat(np.cumsum(run) - run, run)
        return out | {k: np.repeat(binary_values(rows.column(k), kind), run) for k, kind in self.owners.items()}

    def empty(self) -> pa.Table:
        kinds = [("bucket", pa.int32()), *((x, pa.binary()) for x in self.names)]
        return pa.schema(kinds).empty_table()


class Sender:
    """Gathers owners and their items over text slices and packs them in large rows."""

    def __init__(self, packing: Packing, buckets: int):
        self.packing, self.buckets = packing, buckets
        self.parts: list = []
        self.items = self.count = 0

    def add(self, bucket: np.ndarray, owner: np.ndarray, items: dict, owners: dict):
        """Yields packed rows whenever enough has gathered."""
        if len(owner):
            self.parts.append((bucket % self.buckets, owner + self.count, items, owners))
            self.items += len(owner)
            self.count += len(next(iter(owners.values())))
        if self.items >= FLUSH_ITEMS:
            yield from self.flush()

    def flush(self):
        if self.parts:
            bucket, owner, items, owners = zip(*self.parts)
            self.parts, self.items, self.count = [], 0, 0
            yield self.packing.pack(
                np.concatenate(bucket).astype(np.int64), np.concatenate(owner), _join(items), _join(owners)
            )
