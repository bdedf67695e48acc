"""Provider season snapshots: pitcher stats, team batting splits and park factors.

Provider exports change their headers between releases, so each builder resolves
columns by cleaned-up name from the export's own schema and fills what is missing
with typed nulls or documented defaults.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.scalars import team_code
from dugout.operators.reshape import keep_last

log = logging.getLogger(__name__)

PITCHER_STAT_COLUMNS = ["siera", "fip", "xfip", "k_pct", "bb_pct"]


def clean_header(name: str) -> str:
    """Lower case, no spaces, '%' spelled '_pct' (so 'K%' becomes 'k_pct')."""
    return name.lower().replace(" ", "").replace("%", "_pct")


def _first_present(df: DataFrame, *candidates: str) -> str | None:
    for c in candidates:
        if c in df.columns:
            return c
    return None


def harmonize_pitcher_stats(export: DataFrame, *extra: F.Column) -> tuple[DataFrame, list[str]]:
    """Map a pitching export to (pitcher_id, season, siera, fip, xfip, k_pct, bb_pct, *extra).
    Returns the rows and the expected columns the export lacked."""
    by_clean = {}
    for c in export.columns:
        by_clean.setdefault(clean_header(c), c)
    aliases = {"kpct": "k_pct", "bbpct": "bb_pct", "playerid": "idfg"}
    for alias, target in aliases.items():
        if alias in by_clean and target not in by_clean:
            by_clean[target] = by_clean[alias]
    missing = [c for c in ["idfg", "season", *PITCHER_STAT_COLUMNS] if c not in by_clean]
    if missing:
        log.warning("pitching export lacks columns: %s", ", ".join(missing))

    def pick(name: str, dtype: str) -> F.Column:
        if name in by_clean:
            return F.col(f"`{by_clean[name]}`").cast(dtype)
        return F.lit(None).cast(dtype)

    rows = export.select(
        pick("idfg", "bigint").cast("string").alias("pitcher_id"),
        pick("season", "bigint").alias("season"),
        *[pick(c, "double").alias(c) for c in PITCHER_STAT_COLUMNS],
        *extra,
    )
    return rows, missing


def crosswalk_pitcher_stats(export: DataFrame, register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The provider's season stats under league pitcher ids, and the export rows left out.

    A provider id is mapped if its register rows name exactly one league id.  Where several
    rows lead to one season and pitcher, a traded pitcher's total (team '- - -') goes first."""
    named = register.where("idfg is not null and pitcher_id is not null").groupBy("idfg").agg(
        F.min("pitcher_id").alias("league_id"), F.max("pitcher_id").alias("_other")
    )
    named = named.where("league_id = _other").select(F.col("idfg").cast("string").alias("pitcher_id"), "league_id")
    team = _first_present(export, "Team", "Tm", "team")
    total = (F.col(f"`{team}`") == "- - -") if team else F.lit(False)
    rows = harmonize_pitcher_stats(export, F.coalesce(total, F.lit(False)).alias("_total"))[0]
    rows = rows.join(named, "pitcher_id", "left")
    mapped = rows.where("league_id is not null").withColumn("pitcher_id", F.col("league_id")).drop("league_id")
    kept = keep_last(mapped, ["pitcher_id", "season"], ["_total"]).drop("_total")
    return kept, rows.where("league_id is null").drop("league_id", "_total")


def build_batting_splits(export: DataFrame) -> DataFrame:
    """Each team-season row twice, against left- and right-handed starters.  The export
    carries no per-hand values, so both rows are equal.  Null metrics are 0.0."""
    team = _first_present(export, "Team", "Tm", "team")
    wrc = _first_present(export, "wRC+", "wRC_plus", "wrc_plus")
    woba = _first_present(export, "wOBA", "woba")

    def metric(c: str | None) -> F.Column:
        return F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)) if c else F.lit(0.0)

    hands = F.array(F.lit("L"), F.lit("R"))
    return export.select(
        team_code(F.col(f"`{team}`")).alias("team"),
        F.col("season").cast("bigint").alias("season"),
        F.explode(hands).alias("vs_hand"),
        metric(wrc).alias("wrc_plus"),
        metric(woba).alias("woba"),
    )


def normalize_park_factors(export: DataFrame) -> DataFrame:
    """Venue run and home-run factors as ratios: values above 10 are percents and are
    divided by 100; an absent factor column means 100 (a neutral park)."""
    venue = _first_present(export, "Venue", "venue", "Stadium")
    runs = _first_present(export, "Basic", "PF", "park_factor")
    hr = _first_present(export, "HR", "PF_HR")

    def factor(c: str | None) -> F.Column:
        x = F.col(f"`{c}`").cast("double") if c else F.lit(100.0)
        return F.when(x > 10, x / 100).otherwise(x)

    return export.select(
        F.col(f"`{venue}`").alias("venue_name"),
        factor(runs).alias("park_factor_runs"),
        factor(hr).alias("park_factor_hr"),
    )
