"""Document ids inside tasks, where numbers cannot be null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null id, so that null ids come first as they do in Spark's own order.
NO_ID = -(1 << 63)


def with_ids(documents: DataFrame, *columns: str) -> DataFrame:
    """``doc_id`` without nulls, and the given columns."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), *columns)


def without_marks(rows: DataFrame, *columns: str) -> DataFrame:
    """The same rows with the mark turned back to null in ``doc_id`` and the given columns."""
    names = {"doc_id", *columns}
    back: list[Column] = [F.nullif(c, F.lit(NO_ID)).alias(c) if c in names else F.col(c) for c in rows.columns]
    return rows.select(*back)
