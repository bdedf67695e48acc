"""Column expressions shared by the jobs.

All of them are built from `pyspark.sql.functions`, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout import schemas

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Full team names as the schedule feed spells them, and their team codes.
TEAM_NAME_CODES = {
    "Arizona Diamondbacks": "ARI",
    "Atlanta Braves": "ATL",
    "Baltimore Orioles": "BAL",
    "Boston Red Sox": "BOS",
    "Chicago Cubs": "CHC",
    "Chicago White Sox": "CHW",
    "Cincinnati Reds": "CIN",
    "Cleveland Guardians": "CLE",
    "Colorado Rockies": "COL",
    "Detroit Tigers": "DET",
    "Houston Astros": "HOU",
    "Kansas City Royals": "KC",
    "Los Angeles Angels": "LAA",
    "Los Angeles Dodgers": "LAD",
    "Miami Marlins": "MIA",
    "Milwaukee Brewers": "MIL",
    "Minnesota Twins": "MIN",
    "New York Mets": "NYM",
    "New York Yankees": "NYY",
    "Oakland Athletics": "OAK",
    "Philadelphia Phillies": "PHI",
    "Pittsburgh Pirates": "PIT",
    "San Diego Padres": "SD",
    "San Francisco Giants": "SF",
    "Seattle Mariners": "SEA",
    "St. Louis Cardinals": "STL",
    "Tampa Bay Rays": "TB",
    "Texas Rangers": "TEX",
    "Toronto Blue Jays": "TOR",
    "Washington Nationals": "WSH",
}

# Stats-provider team codes that differ from the league's codes; all others are equal.
PROVIDER_CODE_ALIASES = {"KCR": "KC", "SDP": "SD", "SFG": "SF", "TBR": "TB", "WSN": "WSH"}


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def team_code(c: Column) -> Column:
    """Conform a full team name or a provider code to the team code; unknown values pass."""
    codes = {**TEAM_NAME_CODES, **PROVIDER_CODE_ALIASES}
    return F.coalesce(F.try_element_at(_lookup(codes), c), c)


def stripped(c: Column) -> Column:
    """Text without white space at either end, tabs and line ends included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_integer(c: Column) -> Column:
    """Whether text is an optional sign and digits after trimming; null isn't."""
    return F.coalesce(stripped(c).rlike(_INTEGER_TEXT), F.lit(False))


def is_decimal(c: Column) -> Column:
    """Whether text is a plain decimal number after trimming; null, 'NaN' and '-' aren't."""
    return F.coalesce(stripped(c).rlike(_DECIMAL_TEXT), F.lit(False))


def lenient_int(c: Column) -> Column:
    """Text as an integer where it is one, else 0."""
    return F.coalesce(F.when(is_integer(c), stripped(c).try_cast("bigint")), F.lit(0).cast("bigint"))


def lenient_float(c: Column) -> Column:
    """Text as a decimal number, else 0.0 ('5.2' stays 5.2, not five and two thirds)."""
    return F.coalesce(F.when(is_decimal(c), stripped(c).try_cast("double")), F.lit(0.0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)


def fip(home_runs: Column, walks: Column, strikeouts: Column, innings: Column) -> Column:
    """Fielding-independent pitching over summed counts; null without innings."""
    return ratio(13 * home_runs + 3 * walks - 2 * strikeouts, innings) + F.lit(
        schemas.FIP_CONSTANT
    )


def day_number(game_date: Column) -> Column:
    """ISO date text as days since the epoch, the ordering key of range windows."""
    return F.unix_date(F.to_date(game_date))


def exact_sum(c: Column) -> Column:
    """Sum of a one-decimal double column as a decimal, so addition order cannot matter."""
    return F.sum(c.cast("decimal(24,6)"))


def missing_to_null(c: Column) -> Column:
    """NaN as null, so that both spellings of a missing observation behave alike."""
    return F.when(~F.isnan(c), c)


def compass_point(degrees: Column) -> Column:
    """16-point compass name of a wind direction; missing counts as north."""
    points = F.array(*[F.lit(p) for p in schemas.COMPASS_POINTS])
    index = F.pmod(F.bround(F.coalesce(missing_to_null(degrees), F.lit(0.0)) / 22.5, 0), 16)
    return F.element_at(points, index.cast("int") + 1)


def iso_utc_instant(text: Column) -> Column:
    """Timestamp of ISO-8601 text that ends in Z or +00:00, else null."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|\+00:00)$")
    return F.when(ok, F.try_to_timestamp(text))


def utc_day_start(game_date: Column) -> Column:
    """Midnight UTC of an ISO date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(F.to_date(game_date)).cast("bigint") * 86400)


def eastern_clock_text(instant: Column) -> Column:
    """'h:mm AM ET' of an instant, Eastern taken as a fixed four hours behind UTC."""
    seconds = F.unix_seconds(instant) - 4 * 3600
    hour = F.floor(F.pmod(seconds, 86400) / 3600).cast("int")
    minute = F.floor(F.pmod(seconds, 3600) / 60).cast("int")
    hour12 = F.pmod(hour + 11, 12) + 1
    meridiem = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return F.concat(
        hour12.cast("string"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0"),
        F.lit(" "), meridiem, F.lit(" ET"),
    )


def round6(c: Column) -> Column:
    """Six decimal places, as the feature store keeps doubles."""
    return F.round(c, 6)
