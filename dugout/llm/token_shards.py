"""Token ids of a corpus in binary shards, each one wavelet matrix.

Shards are rows of a Parquet table, so they can lie in any store that Spark writes to, and a lost
task leaves nothing behind. Each row holds whole documents in order: their ids, their token counts
and the ids of all tokens as ``WaveletMatrix`` bytes, which give single tokens, counts and
occurrences without decoding the rest.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dugout.llm import scan
from dugout.llm.bpe_codec import LATIN_END, LATIN_STEPS
from dugout.llm.wavelet import WaveletMatrix

SHARD_TOKENS = 1 << 21
#: Words whose ids a worker keeps; the table starts anew when it is full.
KNOWN_WORDS = 300_000


class _Known(dict):
    """Results of a function by its argument, worked out when first asked for."""

    def __init__(self, of: Callable[[str], bytes]):
        self.of = of

    def __missing__(self, key: str) -> bytes:
        out = self[key] = self.of(key)
        return out


class _Encoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Latin text is lower-cased and cut into words here if the file asks for just that, so that only
    the model itself is left for the library to run. All other text goes through the library whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        steps = (rules["normalizer"] or {}).get("normalizers", []) + (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.words = None
        latin = [x["type"] for x in steps] == LATIN_STEPS and steps[1]["pattern"] == {"Regex": r"\s+"}
        if latin and steps[3]["invert"] and not steps[4]["add_prefix_space"]:
            self.words = regex.compile(steps[3]["pattern"]["Regex"]).findall
        added = [x["content"] for x in rules["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, added))).search if added else lambda text: None
        hidden = [*range(33), *range(127, 161), 173]  # bytes that don't print are moved up, in order
        self.byte_symbols = {x: 256 + i for i, x in enumerate(hidden)}
        self.known = _Known(self._word)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1").translate(self.byte_symbols)
        return array("I", [x.id for x in self.tokenizer.model.tokenize(symbols)]).tobytes()

    def _latin(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.words(text.lower())))

    def ids(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers."""
        if not self.words or self.special(text):
            return self._whole(text)
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if text.isascii() or max(text) < LATIN_END:
            return self._latin(text)
        # No word reaches over a space, so each stretch of Latin or other pieces can stand alone.
        pieces = groupby(text.replace("\n", " ").split(" "), lambda x: not x or max(x) < LATIN_END)
        return b"".join((self._latin if latin else self._whole)(" ".join(some)) for latin, some in pieces)


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """The encoder of a file, kept for the next task of the same worker."""
    return _Encoder(path)


def write_token_shards(
    documents: DataFrame, path: str, tokenizer: str, end_id: int, order: list[str | Column] | None = None
) -> None:
    """Encode every row of ``documents(doc_id, text)`` and write the shards to ``path``.

    Documents follow ``order`` (ascending ``doc_id`` by default). ``tokenizer`` is a file of the
    tokenizers library that all executors can read; no special tokens are added but ``end_id``
    after each text. A null text counts as empty. Other columns are ignored.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(x) if isinstance(x, str) else x for x in order or ["doc_id"]]
    names = [f"key{i}" for i in range(len(keys))]
    texts = documents.select("doc_id", "text", *(k.alias(n) for k, n in zip(keys, names)))
    texts = texts.repartitionByRange(parts, *names).sortWithinPartitions(*names).select("doc_id", "text")
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        docs: list = []
        ids: list[bytes] = []

        def shard() -> pa.RecordBatch:
            counts = [len(x) // 4 for x in ids]
            blob = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4")).to_bytes()
            row = {"part": part, "before": before, "n_tokens": sum(counts), "doc_ids": docs, "counts": counts, "tokens": blob}
            return pa.RecordBatch.from_pylist([row])

        size = 0
        for piece in scan.texts(batches):
            for doc, text in zip(*(piece.rows.column(i).to_pylist() for i in (0, 1))):
                text = encoder.ids(text) if text else b""
                docs.append(doc)
                ids.append(text + end)
                size += len(text) // 4 + 1
                if size >= SHARD_TOKENS:
                    yield shard()
                    before, size = before + size, 0
                    docs, ids = [], []
        if docs:
            yield shard()

    shards = texts.mapInArrow(
        encode, "part long, before long, n_tokens long, doc_ids array<long>, counts array<long>, tokens binary"
    )
    shards.write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with ``start``, the number of ids in all shards before each."""
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    first = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    return shards.join(F.broadcast(first), "part").withColumn("start", F.col("first") + F.col("before"))


def token_digests(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from its shard.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, counts, blob in zip(*(batch.column(i) for i in range(4))):
                ids = WaveletMatrix.from_bytes(blob.as_buffer()).values().astype("<u4")
                counts = counts.values.to_numpy()
                end = np.cumsum(counts)
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(end - counts, end)]
                yield pa.RecordBatch.from_arrays(
                    [docs.values, *map(pa.array, (end - counts + start.as_py(), counts, crc))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return shards.select("start", "doc_ids", "counts", "tokens").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
