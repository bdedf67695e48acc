"""Prefix trie of conversations: which openings they share, and how much text that saves.

Conversations are dealt to shards by id. A shard keeps, for every turn at every position, a bitmap
of the conversations that have it there. Going down from the root, the members of a node and'ed
with the bitmaps of the next position are the members of its children. Nodes of different shards
with the same digest of all turns so far are one node of the trie.

What a whole subtree adds up to comes from the shards as well. Each node belongs to its smallest
conversation, which lies in one shard only, so shares of a sum over distinct nodes never overlap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.packing import bucket_count, checkpointed

#: A shard ends after so many conversations (the bits of a bitmap) or so many turns.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 17
ROOT = b""

NODES = (
    "shard long, nth long, parent_nth long, size long, digest binary, depth long, conv_id long, "
    "n_convs long, n_ended long, n_chars long, ends string"
)
SHARES = (
    "digest binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long"
)


def _shard_nodes(shard: int, ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The nodes of some conversations, given in ascending order of ids, each before its subtree."""
    having: list[dict[bytes, int]] = [{} for _ in range(max(map(len, turns)))]
    ended = [0] * (len(having) + 1)
    for i, own in enumerate(turns):
        bit = 1 << i
        ended[len(own)] |= bit
        for at, (key, _) in enumerate(own):
            having[at][key] = having[at].get(key, 0) | bit
    rows: list[tuple] = []
    waiting = [((1 << len(ids)) - 1, 0, ROOT, -1)]
    while waiting:
        members, depth, digest, parent = waiting.pop()
        first = (members & -members).bit_length() - 1
        done = members & ended[depth]
        n_done, ends = done.bit_count(), []
        rest = members ^ done
        while done:
            ends.append(str(ids[(done & -done).bit_length() - 1]))
            done &= done - 1
        n_chars = turns[first][depth - 1][1] if depth else 0
        nth = len(rows)
        rows.append((shard, nth, parent, digest, depth, ids[first], members.bit_count(), n_done, n_chars, ",".join(ends)))
        while rest:
            key = turns[(rest & -rest).bit_length() - 1][depth][0]
            child = members & having[depth][key]
            rest ^= child
            waiting.append((child, depth + 1, hashlib.md5(digest + key, usedforsecurity=False).digest(), nth))
    size = [1] * len(rows)
    for i in range(len(rows) - 1, 0, -1):
        size[rows[i][2]] += size[i]
    shard_, nth_, parent_, *rest_ = zip(*rows)
    types = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 5 + [pa.string()]
    names = [x.split()[0] for x in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((shard_, nth_, parent_, size, *rest_), types)], names=names)


def _local_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of one partition after the other; rows come sorted by conversation and turn."""
    shard = TaskContext.get().partitionId() << 32
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv_id, key, n_chars in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield _shard_nodes(shard, ids, turns)
                    shard, ids, turns, held = shard + 1, [], [], 0
                ids.append(conv_id)
                turns.append([])
            if key is not None:
                turns[-1].append((key, n_chars))
                held += 1
    if ids:
        yield _shard_nodes(shard, ids, turns)


def _subtree_shares(nodes: pa.Table) -> pa.Table:
    """What one shard adds to the sums over each node's subtree."""
    nodes = nodes.sort_by("nth")
    column = lambda name: np.asarray(nodes.column(name))
    nth, size, parent, owner = column("nth"), column("size"), column("parent_nth"), column("owner")
    own = (owner == column("conv_id")).astype(np.int64)

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[nth + size] - total[nth]

    children = np.bincount(parent[1:], own[1:], len(nth)).astype(np.int64)
    above = pa.array(owner[np.maximum(parent, 0)], mask=parent < 0)
    saved = below((column("n_convs") - own) * column("n_chars"))
    kept = [nodes.column(x) for x in ("digest", "depth", "conv_id")]
    names = [x.split()[0] for x in SHARES.split(", ")]
    sums = [pa.array(x) for x in (children, below(own * column("childless")), saved)]
    return pa.Table.from_arrays([*kept, above, nodes.column("n_convs"), *sums], names=names)


def _end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's end lists, which come one after the other, sorted by shard."""
    node, sha = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for digest, ends in zip(*(batch.column(i).to_pylist() for i in range(2))):
            if digest == node:
                sha.update(b",")
            else:
                if node is not None:
                    done.append((node, sha.hexdigest()))
                node, sha = digest, hashlib.sha256()
            sha.update(ends.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, sha.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["digest", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    An opening is a sequence of first turns, equal in role and text; the root is the empty one.
    Returns, per opening:

    - ``conv_id``, the smallest conversation that begins with it, and ``depth``, its turns;
    - ``parent_conv_id``, the ``conv_id`` of the opening without the last turn (root: null);
    - ``n_convs``, conversations beginning with it, and ``n_children``, openings one turn longer;
    - ``n_leaves``, openings from it on that no conversation continues;
    - ``saved_tokens``, the characters spared from it on if every opening is kept only once;
    - ``ends_sha256``, a digest of the ids, ascending and joined by commas, that end with it.

    Turns are ordered by ``turn``, null first, and equal ones by their digests. A null role or text
    counts as empty. ``conversations(conv_id)`` adds conversations that may have no turns. Rows
    without ``conv_id`` take no part, and rows that share one form one conversation. Other columns
    are ignored. A task holds the digests (not the texts) of a few thousand conversations at once.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), key.alias("key"), F.length(text).cast("long").alias("n_chars"), "turn")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = checkpointed(rows.filter("conv_id IS NOT NULL"))
    parts = bucket_count(spark)
    dealt = rows.repartitionByRange(parts, "conv_id").sortWithinPartitions("conv_id", "turn", "key")
    local = checkpointed(dealt.select("conv_id", "key", "n_chars").mapInArrow(_local_nodes, NODES))

    whole = local.groupBy("digest").agg(
        F.min("conv_id").alias("owner"), (F.sum("n_convs") == F.sum("n_ended")).cast("long").alias("childless")
    )
    shares = local.drop("ends").join(whole, "digest").groupBy("shard").applyInArrow(_subtree_shares, SHARES)
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = shares.groupBy("digest", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"), *(F.sum(x).alias(x) for x in sums)
    )
    ends = local.filter("n_ended > 0").repartition(parts, "digest").sortWithinPartitions("digest", "shard")
    ends = ends.select("digest", "ends").mapInArrow(_end_digests, "digest binary, ends_sha256 string")
    return nodes.join(ends, "digest", "left").select(
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
