"""The corpus operators applied to the tables of a folder, each as ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.bpe_codec import decode_ids, encode_texts
from dugout.llm.contamination import leaking_documents
from dugout.llm.license_scan import scan_licenses
from dugout.llm.mixing import mix_sources
from dugout.llm.ngram_join import similar_text_groups
from dugout.llm.passage_removal import remove_recurring_passages
from dugout.llm.perplexity import quality_rules
from dugout.llm.quality_model import score_quality
from dugout.llm.substring_removal import remove_recurring_substrings
from dugout.llm.token_shards import read_token_shards, token_digests, write_token_shards
from dugout.sources.tables import work_dir

#: The end of a document in token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, perplexity and verdict by the quality rules."""
    return quality_rules(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark items, so that they can be kept out of training."""
    return leaking_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, so that one of each can be kept."""
    return similar_text_groups(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document consists of or names in a line of its own."""
    return scan_licenses(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a mix in which small sources weigh more than their size."""
    return mix_sources(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text, learned from the labelled ones."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def substrings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once byte strings of earlier documents are taken out."""
    cut = remove_recurring_substrings(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are taken out."""
    cut = remove_recurring_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to shards and report what they hold of each."""
    return written_tokens(_table(spark, folder, "documents"))


def written_tokens(documents: DataFrame, order: list | None = None) -> DataFrame:
    """Token shards of ``documents`` in a new shared folder, read back as a row per document."""
    spark = documents.sparkSession
    path = work_dir(spark, "tokens")
    write_token_shards(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID, order)
    return token_digests(read_token_shards(spark, path))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_ids(encode_texts(_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
