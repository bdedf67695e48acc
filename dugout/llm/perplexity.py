"""Quality rules: counts over the text, then perplexity bands of each language.

The language model has the probability of each word after the one before it, with modified
Kneser-Ney smoothing. It grows with the corpus: Spark counts the word pairs by hash and keeps what
each adds to a text's log probability under its hash. Tasks hold the values of the most frequent
words and pairs; the others stay in shards as sorted arrays, which the documents' rare words and
pairs are sent to.

Counts are of documents, less one: a pair that no other document has says nothing about whether a
text is like the others, so no text vouches for itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm import scan
from dugout.llm.packing import Packing, Sender, bucket_count, checkpointed
from dugout.llm.text_measures import measures

#: Text length at which half of the variance of a perplexity is due to chance.
STEADY_CHARS = 1000
#: Values held by all tasks: those of words and pairs with at least this fraction of all counts.
COMMON = 1 << 19
COUNTED_TOGETHER = 1 << 20
#: Stands for the start of a text as a first word, and for its end as a second one.
EDGE = np.uint64(0)

_PAIR = np.uint64(0x9FB21C651E98DF25)
_RARE = Packing({"key": "i8"}, {"text_key": "i8"})


def tokens(part: scan.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each word, A-Z folded; Chinese and Japanese characters stand alone."""
    word = scan.words(part, lower=True)
    lead = np.flatnonzero((part.data >= 0xE3) & (part.data <= 0xE9))  # U+3000 to U+9FFF
    if not len(lead):
        return word.doc, word.hash
    start = np.unique(np.concatenate([word.start, lead, lead + 3]))
    within = np.searchsorted(word.start, start, "right") - 1
    inside = start < word.end[within]
    start, within = start[inside], within[inside]
    end = np.minimum(np.append(start[1:], len(part.data)), word.end[within])
    return word.doc[within], scan.range_hashes(scan.byte_values(scan.LOWER[part.data]), start, end)


def _pairs(doc: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first and second word of all pairs, with the edges of each text."""
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = doc[1:] != doc[:-1]
    first = np.where(new[:-1], EDGE, np.concatenate([[EDGE], word[:-1]])) if len(doc) else word
    last = new[1:][: len(doc)]
    return np.concatenate([doc, doc[last]]), np.concatenate([first, word[last]]), np.concatenate([word, np.full(last.sum(), EDGE)])


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return scan.mix(first * _PAIR + second)


def count_pairs(documents: DataFrame) -> DataFrame:
    """``first, second, n``: word pairs of ``documents(text)``, and how many further documents have each."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pairs = np.concatenate(parts, 1)
            _, at, n = np.unique(pairs[0], return_index=True, return_counts=True)
            columns = [pa.array(pairs[1][at].view(np.int64)), pa.array(pairs[2][at].view(np.int64)), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, names=["first", "second", "n"])

        for part in scan.texts(batches):
            doc, first, second = _pairs(*tokens(part))
            key = _pair_keys(first, second)
            _, at = np.unique(scan.mix(key ^ scan.mix(doc.astype(np.uint64) + np.uint64(1))), return_index=True)
            parts.append(np.stack([key[at], first[at], second[at]]))
            if sum(x.shape[1] for x in parts) >= COUNTED_TOGETHER:
                yield counted()
                parts.clear()
        if parts:
            yield counted()

    pairs = documents.select("text").mapInArrow(count, "first long, second long, n long")
    return pairs.groupBy("first", "second").agg((F.sum("n") - 1).alias("n")).filter("n > 0")


def _discount(rows: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes from the count ``n`` of a row."""
    found = rows.agg(*(F.count_if(F.col("n") == k) for k in range(1, 5))).head()
    n1, n2, n3, n4 = (max(x, 1) for x in found)
    y = n1 / (n1 + 2 * n2)
    one, two, more = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [1, 2, 3]).tolist()
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def word_model(pairs: DataFrame) -> tuple[DataFrame, float]:
    """``key, value, n`` of words and pairs, and the log probability of an unknown word.

    The log probability of a text is that of as many unknown words as it has pairs, plus the values
    of its words, its pairs and one edge. A word's value covers its own probability and what it
    leaves for words that were not seen after it.
    """
    second = pairs.groupBy(F.col("second").alias("word")).agg(F.count("*").alias("n"), F.sum("n").alias("seen"))
    second = checkpointed(second)
    known, total = second.agg(F.count("*"), F.sum("n")).head()
    if not known:
        return pairs.select(F.col("first").alias("key"), F.lit(0.0).alias("value"), "n"), 0.0
    taken = _discount(second)
    unknown = second.agg(F.sum(taken)).head()[0] / total / (known + 1)
    second = second.select("word", ((F.col("n") - taken) / total + unknown).alias("alone"), "seen")
    taken = _discount(pairs)
    first = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("n").alias("all"), F.sum(taken).alias("spare"))
    first = first.select("word", "all", (F.col("spare") / F.col("all")).alias("spare"))
    words = second.join(first, "word", "full").select(
        F.col("word").alias("key"),
        (F.coalesce(F.log(F.col("alone") / unknown), F.lit(0.0)) + F.coalesce(F.log("spare"), F.lit(0.0))).alias("value"),
        F.greatest("seen", "all").alias("n"),
    )
    lower = F.col("spare") * F.col("alone")
    both = (
        pairs.withColumn("taken", taken)
        .join(first.withColumnRenamed("word", "first"), "first")
        .join(second.withColumnRenamed("word", "second"), "second")
        .select("first", "second", F.log1p((F.col("n") - F.col("taken")) / F.col("all") / lower).alias("value"), "n")
    )

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            key = pa.array(_pair_keys(first, second).view(np.int64))
            yield pa.RecordBatch.from_arrays([key, batch.column(2), batch.column(3)], names=["key", "value", "n"])

    return words.union(both.mapInArrow(keyed, "key long, value double, n long")), float(np.log(unknown))


def _items(part: scan.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index, ascending, and key of all words, pairs and edges."""
    doc, word = tokens(part)
    of, first, second = _pairs(doc, word)
    doc, key = np.concatenate([of, of]), np.concatenate([second, _pair_keys(first, second)])
    order = np.argsort(doc, kind="stable")
    return doc[order], key[order].view(np.int64)


def _text_keys(part: scan.Texts) -> np.ndarray:
    """A number for each row that only rows with the same id and text share."""
    ids = part.rows.column(0).fill_null(-1).to_numpy().astype(np.int64).view(np.uint64)
    text = scan.range_hashes(scan.byte_values(part.data), part.offset[:-1], part.offset[1:])
    return scan.mix(text ^ scan.mix(ids + np.uint64(1))).view(np.int64)


def _found(keys: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key among the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(key), np.int64), np.zeros(len(key), bool)
    at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
    return at, keys[at] == key


def _rare_values(documents: DataFrame, rare: DataFrame, common: Broadcast) -> DataFrame:
    """``text_key, rare``: sum of the values in shards, over all rows with that key."""
    buckets = bucket_count(documents.sparkSession)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(_RARE, buckets)
        for part in scan.texts(batches):
            doc, key = _items(part)
            left = ~_found(common.value[0], key)[1]
            bucket = (key[left].view(np.uint64) >> np.uint64(1)) % np.uint64(buckets)
            yield from sender.add(bucket.astype(np.int64), doc[left], {"key": key[left]}, {"text_key": _text_keys(part)})
        yield from sender.flush()

    def add_up(sent: pa.Table, shard: pa.Table) -> pa.Table:
        items = _RARE.unpack(sent)
        keys, value = shard.column("key").to_numpy(), shard.column("value").to_numpy()
        order = np.argsort(keys)
        at, there = _found(keys[order], items["key"])
        text, of = np.unique(items["text_key"][there], return_inverse=True)
        return pa.table({"text_key": text, "rare": np.bincount(of, value[order][at[there]], len(text)).astype(float)})

    shards = rare.select(F.pmod(F.shiftrightunsigned("key", 1), F.lit(buckets)).cast("int").alias("bucket"), "key", "value")
    sent = documents.select("doc_id", "text").mapInArrow(send, _RARE.schema)
    sums = sent.groupBy("bucket").cogroup(shards.groupBy("bucket")).applyInArrow(add_up, "text_key long, rare double")
    return sums.groupBy("text_key").agg(F.sum("rare").alias("rare"))


def quality_rules(documents: DataFrame, min_words: int = 20, max_repeated: int = 30, width: float = 5.0) -> DataFrame:
    """Counts, perplexity and verdict for every row of ``documents(doc_id, text, lang)``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or more than ``max_repeated``
    percent of their words in repeated runs. Of the others, ``kept`` drops those whose log
    perplexity lies outside their language's band: the median, plus and minus ``width`` times the
    distance to the upper and lower quartile. The band is wider for short texts, whose perplexity
    varies more by chance. A null ``lang`` is a language of its own; null and
    empty texts count as having no words. Other columns are ignored.
    """
    documents = documents.select("doc_id", "lang", "text")
    values, unknown = word_model(checkpointed(count_pairs(documents)))
    values = checkpointed(values)
    least = (values.agg(F.sum("n")).head()[0] or 0) / COMMON
    held = values.filter(F.col("n") >= least).select("key", "value").orderBy("key").toPandas()
    common = documents.sparkSession.sparkContext.broadcast((held["key"].to_numpy(np.int64), held["value"].to_numpy(float)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, value = common.value
        for part in scan.texts(batches):
            doc, key = _items(part)
            at, there = _found(keys, key)
            found = measures(part, scan.words(part))
            found["text_key"] = _text_keys(part)
            found["n_pairs"] = np.bincount(doc, minlength=len(part.rows)) // 2
            found["common"] = np.bincount(doc[there], value[at[there]], len(part.rows)).astype(float)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column(0), part.rows.column(1), *map(pa.array, found.values())], names=["doc_id", "lang", *found]
            )

    scored = documents.mapInArrow(
        score,
        "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, text_key long, n_pairs long, common double",
    )
    scored = checkpointed(scored)
    rare = _rare_values(documents, values.filter(F.col("n") < least), common)
    rare = rare.join(scored.groupBy("text_key").count(), "text_key").select("text_key", (F.col("rare") / F.col("count")).alias("rare"))
    total = F.col("common") + F.coalesce("rare", F.lit(0.0))
    perplexity = F.when(F.col("n_pairs") > 0, -total / F.col("n_pairs") - unknown).otherwise(0.0)
    scored = scored.join(rare, "text_key", "left").withColumn("log_perplexity", perplexity)
    scored = scored.drop("text_key", "n_pairs", "common", "rare")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    scored = checkpointed(scored.withColumn("base_failed", failed))
    quartile = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = scored.filter("not base_failed").groupBy(F.col("lang").alias("of")).agg(quartile.alias("q"))
    low, mid, high = (F.col("q")[i] for i in range(3))
    bands = bands.select("of", mid.alias("middle"), (width * (low - mid)).alias("lowest"), (width * (high - mid)).alias("highest"))
    firm = F.sqrt(F.col("word_chars") / (F.col("word_chars") + STEADY_CHARS))
    within = ((F.col("log_perplexity") - F.col("middle")) * firm).between(F.col("lowest"), F.col("highest"))
    return (
        scored.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .drop("of", "middle", "lowest", "highest")
    )
