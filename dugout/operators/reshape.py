"""Keep-last merges and the unpivot / pivot between games and team sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tells in which order rows landed, where several of one landing share a key.
LANDED = "_landed"


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], ties: bool = True) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple, all columns unchanged.
    Among equal ones the greatest row wins; without `ties`, they must be copies, and only
    `order` is compared, so that a large payload is shuffled once.

    A `max_by` aggregate is combined map-side, so a hot key costs one partial row per
    task rather than one task holding the whole key."""
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    ordered = [F.col(c) for c in order] + [F.col(c) for c in rest if ties and c not in order]
    kept = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*ordered)).alias("_kept")
    )
    return kept.select(*[F.col(k) for k in keys], *[F.col(f"_kept.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union old and new rows by column name and keep one row per key, new rows winning and,
    of several new ones, the last by `LANDED` where they have that column.

    Incoming rows are cast to the existing schema first, so a type conflict fails at
    the cast rather than deep inside a union.  Columns missing on one side are null."""
    aligned = incoming.select(
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            if f.name in incoming.columns
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in existing.schema.fields
        ],
        *[F.col(c) for c in incoming.columns if c not in existing.columns and c != LANDED],
        (F.col(LANDED) if LANDED in incoming.columns else F.lit(0)).alias(LANDED),
    )
    both = existing.withColumn("_batch", F.lit(0)).unionByName(
        aligned.withColumn("_batch", F.lit(1)), allowMissingColumns=True
    )
    return keep_last(both, keys, ["_batch", LANDED]).drop("_batch", LANDED)


def games_to_team_sides(games: DataFrame, carry: Sequence[str] = ("game_id", "game_date", "season")) -> DataFrame:
    """One row per team side: side 'home' with the home team, then 'away'."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.lit("home").alias("side")),
        F.struct(F.col("away_team").alias("team"), F.lit("away").alias("side")),
    )
    return games.select(*carry, F.inline(sides))


def team_sides_to_games(
    sides: DataFrame, key: str, values: Sequence[str], side_col: str = "side"
) -> DataFrame:
    """Pivot side rows back to one row per game with `home_` and `away_` columns.

    A grouped aggregate replaces a self-join; each side's values travel as one struct so
    nulls inside a matched row stay null.  A missing side gives nulls."""
    state = F.struct(*[F.col(v) for v in values])
    pivoted = sides.groupBy(key).agg(
        F.max(F.when(F.col(side_col) == "home", state)).alias("_home"),
        F.max(F.when(F.col(side_col) == "away", state)).alias("_away"),
    )
    return pivoted.select(
        key,
        *[F.col(f"_home.{v}").alias(f"home_{v}") for v in values],
        *[F.col(f"_away.{v}").alias(f"away_{v}") for v in values],
    )
