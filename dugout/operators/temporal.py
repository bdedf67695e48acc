"""Calendar-window, as-of and chronological-split operators for keyed, dated tables.

Design note: every windowed operator first reduces its input to one row per
(key, day) with a partial (map-side) aggregation.  A window partition then holds
at most one row per calendar day of a key and season, so a hot key (the blank
team, a shared venue, a run of repeated rows) cannot put an unbounded group into
one task.  The per-row results are recovered with an equi-join on (key, day),
whose skew AQE can split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.scalars import day_number

_DAY = "_day"


def daily_totals(
    df: DataFrame, keys: Sequence[str], date_col: str, sums: Mapping[str, Column]
) -> DataFrame:
    """One row per key and date with the given aggregate expressions."""
    return df.groupBy(*keys, date_col).agg(*[expr.alias(name) for name, expr in sums.items()])


def trailing_sums(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    columns: Mapping[str, str],
    days: int,
) -> DataFrame:
    """Sum `columns` (output name -> input column) over the `days` calendar days before
    each row's date: day d - days is in, day d itself is out.  `daily` must hold one
    row per key and date; a `_day` column that it has must be the date's day number, and rows
    already in its order aren't sorted again.  An empty window sums to null."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col(_DAY))
        .rangeBetween(-days, -1)
    )
    staged = daily if _DAY in daily.columns else daily.withColumn(_DAY, day_number(F.col(date_col)))
    return staged.select(
        *staged.columns, *[F.sum(src).over(w).alias(out) for out, src in columns.items()]
    )


def trailing_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    sums: Mapping[str, Column],
    days: int,
) -> DataFrame:
    """Attach to every row of `df` the sums of `sums` over the same key's rows dated in
    [d - days, d - 1].  Rows of the same day never see each other; repeated rows count
    separately.  Empty windows give null; callers choose the default."""
    staged = {f"_day_{name}": expr for name, expr in sums.items()}
    daily = daily_totals(df, keys, date_col, staged)
    windowed = trailing_sums(
        daily, keys, date_col, {name: f"_day_{name}" for name in sums}, days
    ).select(*keys, date_col, *sums.keys())
    return df.join(windowed, [*keys, date_col], "left")


def asof_join_backward(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    date_col: str,
    order_within_day: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each left row, the values of the right row with the same `by` keys and the
    greatest (date, *order_within_day) whose date is on or before the left row's date.
    No tolerance; unmatched left rows get nulls; nulls inside the matched row stay null.

    The right side is first reduced to its last row per key and day, and the left side
    to its distinct (key, day) probes, so the window that carries the state forward
    holds at most two rows per key and calendar day."""
    state = F.struct(*[F.col(v) for v in values])
    last_of_day = right.groupBy(*by, date_col).agg(
        F.max_by(state, F.struct(*[F.col(c) for c in order_within_day])).alias("_state")
    )
    state_type = last_of_day.schema["_state"].dataType
    probes = (
        left.select(*by, date_col)
        .distinct()
        .withColumn("_state", F.lit(None).cast(state_type))
        .withColumn("_probe", F.lit(1))
    )
    tagged = last_of_day.withColumn("_probe", F.lit(0)).unionByName(probes)
    w = (
        Window.partitionBy(*by)
        .orderBy(day_number(F.col(date_col)), F.col("_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = (
        tagged.withColumn("_state", F.last("_state", ignorenulls=True).over(w))
        .where(F.col("_probe") == 1)
        .select(*by, date_col, *[F.col(f"_state.{v}").alias(v) for v in values])
    )
    kept = [c for c in left.columns if c not in values]
    return left.select(*kept).join(found, [*by, date_col], "left")


def chronological_split(
    df: DataFrame, date_col: str, id_col: str, holdout_ratio: float
) -> DataFrame:
    """Add `split`: in (date, id as text) order the first floor(n * (1 - ratio)) rows are
    'train' and the rest 'validation'.  The cut may fall inside a date.

    Only the per-date counts (bounded by the calendar) pass through an unpartitioned
    running total, and only the rows of the date that holds the cut are ranked."""
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(running), F.lit(0))
    cut = F.floor(F.sum("_rows").over(Window.partitionBy()) * F.lit(1 - holdout_ratio))
    dates = per_date.select(date_col, (cut - before).alias("_wanted"), "_rows")
    dated = df.join(dates, date_col)
    whole = (F.col("_wanted") <= 0) | (F.col("_wanted") >= F.col("_rows"))
    train = F.when(F.col("_rank") <= F.col("_wanted"), F.lit("train")).otherwise(F.lit("validation"))
    within = Window.partitionBy(date_col).orderBy(F.col(id_col).cast("string"))
    parted = dated.where(~whole).withColumn("_rank", F.row_number().over(within))
    kept = dated.where(whole).withColumn("_rank", F.lit(1))
    return kept.unionByName(parted).withColumn("split", train).drop("_wanted", "_rows", "_rank")
