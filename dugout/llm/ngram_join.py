"""Similarity join of texts on word n-gram sets, by searching inverted lists for T occurrences.

Two texts link when their sets of distinct ``shingle``-word sequences have a Jaccard similarity
of ``percent`` or more. A text of ``s`` shingles then shares at least ``T = percent * s`` of them
with each partner, so

1. shingles are dealt by hash, and those that only one distinct set holds are left out;
2. sets with fewer than ``T`` shared shingles have no partner and go;
3. of the rest, only the shortest inverted lists (all but the ``T - 1`` longest) can bring up
   candidates; they form families that hold all links;
4. in each family, a text's short lists are merged and its long ones, kept as bits, are probed
   (DivideSkip), which gives the exact overlap with every text that is not yet reached.

Texts with equal sets count as one set throughout, so copies cost nothing after the first step.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm import scan
from dugout.llm.components import components
from dugout.llm.packing import Packing, Sender, bucket_count, checkpointed
from dugout.llm.row_ids import with_ids, without_marks

#: Sets searched together in one task; larger families are searched pair by pair of such blocks.
FAMILY_BLOCK = 20_000

#: A list is long if it holds more than one in so many of the sets that are searched.
_LONG = 16

_TOKEN_BITS = np.uint64((1 << 48) - 1)
_SHINGLES = Packing({"token": "u6"}, {"set": "i8", "size": "i4"})
_SHARED = Packing({"token": "u6", "lists": "u2"}, {"set": "i8", "size": "i4"})


def shingle_sets(part: scan.Texts, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as text index and 48-bit hash, in order of both.

    A text with fewer words than a shingle has all its words as its only one.
    """
    word = scan.words(part, lower=True)
    count = np.bincount(word.doc, minlength=len(part.rows))
    first = np.cumsum(count) - count
    start = np.arange(len(word.doc))
    whole = start + shingle <= (first + count)[word.doc]
    short = first[(count > 0) & (count < shingle)]
    start = np.concatenate([start[whole], short])
    end = np.concatenate([start[: int(whole.sum())] + shingle, short + count[word.doc[short]]])
    token = scan.range_hashes(word.hash, start, end) & _TOKEN_BITS
    key = np.sort(word.doc[start].astype(np.uint64) << np.uint64(48) | token)
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    return (key >> np.uint64(48)).astype(np.int64), key & _TOKEN_BITS


def _digests(doc: np.ndarray, token: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a 64-bit digest that equal sets share (0: empty)."""
    size = np.bincount(doc, minlength=texts)
    total = np.concatenate([[np.uint64(0)], np.cumsum(scan.mix(token + np.uint64(1)))])
    end = np.cumsum(size)
    digest = scan.mix(total[end] - total[end - size] + size.astype(np.uint64))
    return size, np.where(size > 0, digest, 0).view(np.int64)


def set_table(documents: DataFrame, shingle: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set`` for every text, ``set`` being the digest of its shingle set."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in scan.texts(batches):
            size, digest = _digests(*shingle_sets(part, shingle), len(part.rows))
            yield pa.RecordBatch.from_arrays(
                [part.rows.column(0), pa.array(size), pa.array(digest)], names=["doc_id", "n_shingles", "set"]
            )

    return documents.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set long")


def _need(size: np.ndarray, percent: int) -> np.ndarray:
    return -(-size.astype(np.int64) * percent // 100)


def _shared_sets(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Sets that could have a partner: ``set, size, tokens``, tokens with short lists first."""
    buckets = bucket_count(documents.sparkSession)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(_SHINGLES, buckets)
        for part in scan.texts(batches):
            doc, token = shingle_sets(part, shingle)
            size, digest = _digests(doc, token, len(part.rows))
            yield from sender.add(token.astype(np.int64), doc, {"token": token}, {"set": digest, "size": size})
        yield from sender.flush()

    def lists(rows: pa.Table) -> pa.Table:
        """Inverted lists of two sets or more, sent on to their sets."""
        got = _SHINGLES.unpack(rows)
        order = np.argsort(got["token"])
        same = np.diff(got["token"][order]) == 0
        order = order[np.append(same, False) | np.append(False, same)]
        token, of, size = (got[k][order] for k in ("token", "set", "size"))
        order = np.lexsort((of, token))
        token, of, size = token[order], of[order], size[order]
        new = np.append(True, (token[1:] != token[:-1]) | (of[1:] != of[:-1]))[: len(token)]
        token, of, size = token[new], of[new], size[new]
        _, at, count = np.unique(token, return_inverse=True, return_counts=True)
        length = count[at] if len(token) else np.empty(0, np.int64)
        order = np.flatnonzero(length > 1)
        order = order[np.argsort(of[order], kind="stable")]
        if not len(order):
            return _SHARED.empty()
        sets, first, owner = np.unique(of[order], return_index=True, return_inverse=True)
        packed = _SHARED.pack(
            sets[owner] % buckets, owner,
            {"token": token[order], "lists": np.minimum(length[order], 65535)},
            {"set": sets, "size": size[order][first]},
        )
        return pa.Table.from_batches([packed])

    def survivors(rows: pa.Table) -> pa.Table:
        got = _SHARED.unpack(rows)
        order = np.lexsort((got["token"], got["lists"], got["set"]))
        sets, first, count = np.unique(got["set"][order], return_index=True, return_counts=True)
        size = got["size"][order][first]
        keep = count >= _need(size, percent)
        token = got["token"][order][np.repeat(keep, count)].astype(np.int64)
        offset = np.concatenate([[0], np.cumsum(count[keep])]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(offset), pa.array(token))
        return pa.table({"set": sets[keep], "size": size[keep].astype(np.int32), "tokens": tokens})

    sent = documents.select("doc_id", "text").mapInArrow(send, _SHINGLES.schema)
    shared = sent.groupBy("bucket").applyInArrow(lists, _SHARED.schema)
    return shared.groupBy("bucket").applyInArrow(survivors, "set long, size int, tokens array<long>")


class _Lists:
    """Inverted lists over some of a family's sets.

    Lists that hold more than one in ``_LONG`` of these sets are kept as bits, a row for each set,
    so that all of them are probed at once.
    """

    def __init__(self, token: np.ndarray, member: np.ndarray):
        self.sets, row = np.unique(member, return_inverse=True)
        order = np.argsort(token, kind="stable")
        self.row = row[order]
        self.token, self.start = np.unique(token[order], return_index=True)
        self.length = np.diff(np.append(self.start, len(order)))
        self.is_long = self.length * _LONG > len(self.sets)
        long = np.flatnonzero(self.is_long)
        self.bit = np.cumsum(self.is_long) - 1
        self.bits = np.zeros((len(self.sets), len(long) // 64 + 1), np.uint64)
        of = np.repeat(long, self.length[long])
        row = self.row[scan.spread(self.start[long], self.length[long])]
        np.add.at(self.bits.reshape(-1), row * self.bits.shape[1] + (self.bit[of] >> 6), self._flag(of))

    def _flag(self, i: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (self.bit[i] & 63).astype(np.uint64)

    def overlaps(self, query: np.ndarray, need: int) -> tuple[np.ndarray, np.ndarray]:
        """Members that occur in ``need`` or more of the query's lists, and in how many."""
        at = np.minimum(np.searchsorted(self.token, query), len(self.token) - 1)
        at = at[self.token[at] == query]
        if len(at) < need:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        short, long = at[~self.is_long[at]], at[self.is_long[at]]
        merged = self.row[scan.spread(self.start[short], self.length[short])]
        if need > len(long):
            found, count = np.unique(merged, return_counts=True)
            found, count = found[count >= need - len(long)], count[count >= need - len(long)]
            bits = self.bits[found]
        else:
            found, count, bits = np.arange(len(self.sets)), np.bincount(merged, minlength=len(self.sets)), self.bits
        probe = np.zeros(self.bits.shape[1], np.uint64)
        np.add.at(probe, self.bit[long] >> 6, self._flag(long))
        count = count + np.bitwise_count(bits & probe).sum(axis=1, dtype=np.int64)
        return self.sets[found[count >= need]], count[count >= need]


def linked_groups(token: np.ndarray, count: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Connected groups of sets, as the index of each set's first member.

    ``token`` holds ``count[i]`` shared shingles of each set ``i``, ``size`` the full set sizes.
    Each set searches the lists of the sets not yet reached; the lists are rebuilt whenever half
    of their sets have been reached, so a group of near copies costs about one pass.
    """
    n = len(size)
    end = np.cumsum(count)
    member = np.repeat(np.arange(n), count)
    root = np.full(n, -1)
    lists, indexed, left = _Lists(token, member), n, n
    for seed in range(n):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        left -= 1
        queue = deque([seed])
        while queue and left:
            if left <= indexed // 2:
                open_now = (root < 0)[member]
                lists, indexed = _Lists(token[open_now], member[open_now]), left
            q = queue.popleft()
            found, common = lists.overlaps(token[end[q] - count[q] : end[q]], int(_need(size[q], percent)))
            union = size[q] + size[found] - common
            found = found[(root[found] < 0) & (100 * common >= percent * union)]
            root[found] = seed
            left -= len(found)
            queue.extend(found.tolist())
    return root


def similar_text_groups(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    Words are runs without ASCII white space, A-Z folded. A text of fewer words than a shingle is
    one shingle; null, empty and blank texts have none and link with nothing. A null ``doc_id`` is
    the smallest, and repeated rows are linked like any copies. Other columns are ignored. Sets
    compare by 48-bit shingle hashes.
    """
    documents = with_ids(documents, "text")
    sets = checkpointed(set_table(documents, shingle))
    shared = checkpointed(_shared_sets(documents, shingle, percent))
    rest = F.size("tokens") - F.ceil(F.col("size") * percent / 100).cast("int") + 1
    short = shared.select("set", F.explode(F.slice("tokens", F.lit(1), rest)).alias("token"))
    hubs = short.groupBy("token").agg(F.min("set").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    near = short.join(hubs, "token").filter("set != hub").select(F.col("set").alias("a"), F.col("hub").alias("b"))
    family = components(near.distinct()).withColumnsRenamed({"node": "set", "component": "family"})

    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    placed = (
        shared.join(family, "set")
        .join(blocks, "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "size", "tokens")
    )

    def search(rows: pa.Table) -> pa.Table:
        tokens = rows.column("tokens").combine_chunks()
        count = tokens.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        of = rows.column("set").to_numpy()
        root = linked_groups(tokens.flatten().to_numpy(), count, rows.column("size").to_numpy().astype(np.int64), percent)
        return pa.table({"a": of, "b": of[root]})

    links = placed.groupBy("family", "i", "j").applyInArrow(search, "a long, b long").filter("a != b")
    joined = components(links)
    firsts = sets.filter("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first_doc"))
    firsts = firsts.join(joined, firsts["set"] == joined["node"], "left").drop("node")
    groups = (
        firsts.filter("component is not null").groupBy("component").agg(F.min("first_doc").alias("group_doc"))
    )
    reached = firsts.join(groups, "component", "left").select("set", F.coalesce("group_doc", "first_doc").alias("reached"))
    own = (F.col("set") == F.col("s")) & (F.col("n_shingles") > 0)
    grouped = sets.join(reached.withColumnRenamed("set", "s"), own, "left")
    return without_marks(
        grouped.select("doc_id", "n_shingles", F.coalesce("reached", "doc_id").alias("component_id")), "component_id"
    )
