"""Landed payloads to the four stored game tables.

Payloads arrive as rows tagged with their landing day (`batch_id`) and order
(`pos`); "the last landing wins" always means the greatest (batch_id, pos).  Every
builder handles any number of days and seasons at once; season is the calendar year
of each row's date.  Nested arrays are flattened with `posexplode`, `filter` and
`aggregate`, so no row loop leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions.scalars import is_decimal, is_integer, lenient_float, lenient_int, stripped, team_code
from dugout.operators.reshape import LANDED, keep_last


def counted() -> F.Column:
    """Regular-season and postseason games."""
    return F.col("game_type").isin(*schemas.COUNTED_GAME_TYPES)


def season_of(game_date) -> F.Column:
    return F.year(F.to_date(game_date)).cast("bigint")


def latest_landing(game_feed: DataFrame) -> DataFrame:
    """Each game's latest schedule row, whatever its type and status."""
    return keep_last(game_feed, ["game_id"], ["batch_id", "pos"])


def flatten_probable_pitchers(probable_feed: DataFrame) -> DataFrame:
    """One (home_sp_id, away_sp_id) pair per game: the last entry in landing order, date
    order and game order wins; a missing pitcher or id is ''."""
    dates = probable_feed.select(
        "batch_id", "pos", F.posexplode("dates").alias("date_pos", "d")
    )
    games = dates.select(
        "batch_id", "pos", "date_pos", F.posexplode("d.games").alias("game_pos", "g")
    ).where(F.col("g.gamePk").isNotNull())

    def pitcher(side: str) -> F.Column:
        return F.coalesce(
            F.col(f"g.teams.{side}.probablePitcher.id").cast("string"), F.lit("")
        )

    entries = games.select(
        F.col("g.gamePk").cast("string").alias("game_id"),
        F.struct(pitcher("home").alias("home_sp_id"), pitcher("away").alias("away_sp_id")).alias(
            "ids"
        ),
        F.struct("batch_id", "pos", "date_pos", "game_pos").alias("walk"),
    )
    return entries.groupBy("game_id").agg(F.max_by("ids", "walk").alias("ids")).select(
        "game_id", "ids.home_sp_id", "ids.away_sp_id"
    )


def build_game_logs(game_feed: DataFrame, probable_feed: DataFrame) -> DataFrame:
    """Stored games: counted games that are final or upcoming, latest kept landing per
    game.  Scores only for finals (a final without a score gets 0)."""
    kept = game_feed.where(counted() & F.col("status").isin(*schemas.STORED_GAME_STATUSES))
    latest = keep_last(kept, ["game_id"], ["batch_id", "pos"])
    final = F.col("status") == "Final"
    games = latest.select(
        F.col("game_id").cast("string").alias("game_id"),
        "game_date",
        season_of(F.col("game_date")).alias("season"),
        team_code(F.col("home_name")).alias("home_team"),
        team_code(F.col("away_name")).alias("away_team"),
        F.when(final, F.coalesce("home_score", F.lit(0))).alias("home_score"),
        F.when(final, F.coalesce("away_score", F.lit(0))).alias("away_score"),
        "venue_name",
        F.col("venue_id").cast("string").alias("venue_id"),
        "status",
    )
    starters = flatten_probable_pitchers(probable_feed)
    return games.join(starters, "game_id", "left").select(
        "game_id", "game_date", "season", "home_team", "away_team", "home_score",
        "away_score", "venue_name", "venue_id",
        F.coalesce("home_sp_id", F.lit("")).alias("home_sp_id"),
        F.coalesce("away_sp_id", F.lit("")).alias("away_sp_id"),
        "status",
    )


def build_team_schedules(game_feed: DataFrame) -> DataFrame:
    """One row per team and date from counted games of any status; the last landing
    (home before away within a row) wins."""
    sides = F.array(
        F.struct(F.col("home_name").alias("team"), F.lit(0).alias("side_pos")),
        F.struct(F.col("away_name").alias("team"), F.lit(1).alias("side_pos")),
    )
    rows = game_feed.where(counted()).select(
        "game_date", "venue_name", "batch_id", "pos", F.inline(sides)
    )
    last = rows.groupBy("team", "game_date").agg(
        F.max_by("venue_name", F.struct("batch_id", "pos", "side_pos")).alias("venue_name")
    )
    return last.select(
        "team", "game_date", "venue_name", F.lit("").alias("venue_tz"),
        season_of(F.col("game_date")).alias("season"),
    )


def completed_game_boxscores(game_feed: DataFrame, boxscores: DataFrame) -> DataFrame:
    """The latest box score of each game whose latest schedule row is a counted final,
    dated from that schedule row."""
    done = latest_landing(game_feed).where(counted() & (F.col("status") == "Final")).select(
        F.col("game_id").cast("string").alias("game_id"),
        "game_date",
        season_of(F.col("game_date")).alias("season"),
    )
    boxes = keep_last(boxscores, ["game_id"], ["batch_id", "pos"], ties=False)
    return done.join(boxes, "game_id", "inner")


def _side_team(side: str) -> F.Column:
    return F.coalesce(F.col(f"teamInfo.{side}.abbreviation"), F.lit(""))


def _is_person(entry) -> F.Column:
    return entry["personId"].isNotNull() & (entry["personId"] != 0)


def flatten_pitcher_lines(boxes: DataFrame) -> DataFrame:
    """One stat line per pitcher appearance of the chosen box scores: header entries
    (person 0 or null) dropped, the first remaining pitcher is the starter.  `_landed`
    orders the lines of a game, home before away."""
    per_side = []
    for nth, side in enumerate(("home", "away")):
        per_side.append(
            boxes.select(
                "game_id", "game_date", "season", _side_team(side).alias("team"), F.lit(nth * 10_000).alias("first"),
                F.posexplode(F.filter(F.col(f"{side}Pitchers"), _is_person)).alias("n", "e"),
            )
        )
    lines = per_side[0].unionByName(per_side[1])
    h, bb, k = lenient_int(F.col("e.h")), lenient_int(F.col("e.bb")), lenient_int(F.col("e.k"))
    return lines.select(
        F.col("e.personId").cast("string").alias("pitcher_id"),
        "game_id", "game_date", "season", "team",
        F.when(F.col("n") == 0, F.lit("SP")).otherwise(F.lit("RP")).alias("role"),
        F.lit("").alias("handedness"),
        F.lit(False).alias("is_closer"),
        lenient_float(F.col("e.ip")).alias("innings_pitched"),
        k.alias("strikeouts"),
        bb.alias("walks"),
        lenient_int(F.col("e.er")).alias("earned_runs"),
        h.alias("hits_allowed"),
        lenient_int(F.col("e.hr")).alias("home_runs_allowed"),
        lenient_int(F.col("e.p")).alias("pitches"),
        (h + bb + k).alias("batters_faced"),
        (F.col("first") + F.col("n")).alias(LANDED),
    )


def flatten_team_batting(boxes: DataFrame) -> DataFrame:
    """One batting line per side of the chosen box scores: totals as lenient integers,
    doubles and triples summed over real batters, PA = AB + BB.  `_landed` puts the home
    side first."""
    per_side = []
    for nth, side in enumerate(("home", "away")):
        totals = F.col(f"{side}BattingTotals")
        batters = F.filter(F.col(f"{side}Batters"), _is_person)

        def summed(field: str, batters=batters) -> F.Column:
            return F.aggregate(
                batters, F.lit(0).cast("bigint"), lambda acc, b: acc + lenient_int(b[field])
            )

        def total(field: str, totals=totals) -> F.Column:
            return F.when(totals.isNull(), F.lit(0).cast("bigint")).otherwise(
                lenient_int(totals[field])
            )

        per_side.append(
            boxes.select(
                _side_team(side).alias("team"), "game_id", "game_date", "season", F.lit(nth).alias(LANDED),
                total("ab").alias("at_bats"), total("h").alias("hits"),
                summed("doubles").alias("doubles"), summed("triples").alias("triples"),
                total("hr").alias("home_runs"), total("k").alias("strikeouts"),
                total("bb").alias("walks"),
            )
        )
    lines = per_side[0].unionByName(per_side[1])
    return lines.select(
        "team", "game_id", "game_date", "season",
        (F.col("at_bats") + F.col("walks")).alias("plate_appearances"),
        "at_bats", "hits", "doubles", "triples", "home_runs", "strikeouts", "walks", LANDED,
    )


def range_start(date: F.Column) -> F.Column:
    """First day of the seven-day range from 1 January that holds a date."""
    return F.date_sub(date, F.pmod(F.dayofyear(date) - 1, F.lit(7)))


def ingest_coverage(game_feed: DataFrame) -> DataFrame:
    """Games found and completed per season and seven-day backfill range (from 1 January,
    the last range clipped at 31 December), by each game's latest landing."""
    latest = latest_landing(game_feed).withColumn("_d", F.to_date("game_date"))
    dec31 = F.make_date(F.year("_d"), F.lit(12), F.lit(31))
    ranged = latest.select(
        season_of(F.col("game_date")).alias("season"),
        range_start(F.col("_d")).alias("range_start"),
        dec31.alias("_dec31"),
        (counted() & (F.col("status") == "Final")).alias("_done"),
    )
    return ranged.groupBy("season", "range_start").agg(
        F.count(F.lit(1)).alias("games_found"),
        F.count_if("_done").alias("games_completed"),
        F.first("_dec31").alias("_dec31"),
    ).select(
        "season", "range_start",
        F.least(F.date_add("range_start", 6), F.col("_dec31")).alias("range_end"),
        "games_found", "games_completed",
    )


def conformed(rows: DataFrame, columns: list[str], aliases: DataFrame) -> DataFrame:
    """`rows` with the team names and codes in `columns` replaced by the league's team codes.

    An alias counts if all its rows in `aliases(alias, team_code)` name one code; other
    values go through the built-in code list, and pass where that lacks them too.  White
    space around a value doesn't matter."""
    known = aliases.where("alias is not null and team_code is not null").groupBy(stripped(F.col("alias")).alias("_alias"))
    known = known.agg(F.min("team_code").alias("_code"), F.max("team_code").alias("_other"))
    known = known.where("_code = _other").drop("_other")
    for c in columns:
        value = stripped(F.col(c))
        listed = F.when(team_code(value) != value, team_code(value))
        rows = rows.withColumn("_alias", value).join(known, "_alias", "left").withColumn(
            c, F.coalesce(F.col("_code"), listed, F.col(c))
        ).drop("_alias", "_code")
    return rows


def fill_pitcher_handedness(lines: DataFrame, register: DataFrame) -> DataFrame:
    """Pitcher lines with missing hands filled from the register.  A hand that is L or R stays;
    any other becomes the register's, or '' where its rows name none or both."""
    hands = register.where(F.col("throws").isin("L", "R") & F.col("pitcher_id").isNotNull())
    hands = hands.groupBy("pitcher_id").agg(F.min("throws").alias("_hand"), F.max("throws").alias("_other"))
    filled = lines.join(hands.where("_hand = _other").drop("_other"), "pitcher_id", "left").withColumn(
        "handedness",
        F.when(F.col("handedness").isin("L", "R"), F.col("handedness")).otherwise(F.coalesce("_hand", F.lit(""))),
    )
    return filled.select(*lines.columns)


def audit_landed_games(game_feed: DataFrame, probable_feed: DataFrame, boxscores: DataFrame) -> DataFrame:
    """`game_id, problem, side, game_date`: what ingestion fills with zeros or blanks in each
    completed game, found in one pass over the games, so that it can be fetched again."""
    done = latest_landing(game_feed).where(counted() & (F.col("status") == "Final")).select(
        F.col("game_id").cast("string").alias("game_id"), "game_date", "home_score", "away_score"
    )
    boxes = keep_last(boxscores, ["game_id"], ["batch_id", "pos"], ties=False)
    rows = done.join(boxes, "game_id", "left").join(flatten_probable_pitchers(probable_feed), "game_id", "left")
    has_box = F.col("batch_id").isNotNull()
    totals, counts = ["ab", "h", "hr", "bb", "k"], ["h", "er", "bb", "k", "hr", "p"]

    def any_bad(entry, fields: list[str]) -> F.Column:
        return reduce(lambda a, b: a | b, [~is_integer(entry[f]) for f in fields])

    def bad_number(side: str) -> F.Column:
        entry = F.col(f"{side}BattingTotals")
        pitchers = F.exists(
            F.filter(F.col(f"{side}Pitchers"), _is_person), lambda e: any_bad(e, counts) | ~is_decimal(e["ip"])
        )
        return (entry.isNotNull() & any_bad(entry, totals)) | F.coalesce(pitchers, F.lit(False))

    checks = {
        "no_boxscore": lambda side: ~has_box,
        "no_score": lambda side: F.col(f"{side}_score").isNull(),
        "no_starter": lambda side: F.coalesce(F.col(f"{side}_sp_id"), F.lit("")) == "",
        "no_team_code": lambda side: has_box & (_side_team(side) == ""),
        "no_totals": lambda side: has_box & F.col(f"{side}BattingTotals").isNull(),
        "no_pitchers": lambda side: has_box
        & (F.coalesce(F.size(F.filter(F.col(f"{side}Pitchers"), _is_person)), F.lit(0)) <= 0),
        "bad_number": lambda side: has_box & bad_number(side),
    }
    found = F.array(*[
        F.struct(F.lit(name).alias("problem"), check("home").alias("home"), check("away").alias("away"))
        for name, check in checks.items()
    ])
    side = F.when(F.col("home") & F.col("away"), "both").when(F.col("home"), "home").otherwise("away")
    return rows.select("game_id", "game_date", F.inline(found)).where("home or away").select(
        "game_id", "problem", side.alias("side"), "game_date"
    )


def normalize_team_codes(sources: dict[str, tuple[DataFrame, list[str]]], aliases: DataFrame) -> DataFrame:
    """`source, team, team_code`: each distinct team name or code as it stands in each source,
    conformed to the team code; unknown values pass.  `sources` gives each one's rows and
    the columns that hold teams."""
    values = [
        rows.select(F.lit(name).alias("source"), F.explode(F.array(*columns)).alias("team"))
        for name, (rows, columns) in sources.items()
    ]
    teams = reduce(DataFrame.unionByName, values).where("team is not null").distinct()
    return conformed(teams.withColumn("team_code", F.col("team")), ["team_code"], aliases)
