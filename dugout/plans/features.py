"""Per-game feature rows: starter form, team offense, bullpen, park, weather, travel.

Side-level work happens on one row per team side of a game (home, away); each part
attaches its columns to those side rows, and a single grouped pivot on `game_id`
turns them back into game rows.  Windows run on day-grain tables (one row per
entity, season and day), so no window partition grows with the row count.  Every
entity partition includes `season`: windows, lags and lookups restart each season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions.scalars import day_number, exact_sum, fip, ratio
from dugout.operators.reshape import games_to_team_sides, team_sides_to_games
from dugout.operators.temporal import (
    asof_join_backward,
    daily_totals,
    trailing_sums,
    trailing_window_sums,
)

SIDE_KEYS = ["game_id", "game_date", "season", "side", "team"]


# ---------------------------------------------------------------- game sides


def game_sides(games: DataFrame) -> DataFrame:
    """One row per team side with the side's own starter and the opposing starter."""
    sides = F.array(
        F.struct(
            F.lit("home").alias("side"), F.col("home_team").alias("team"),
            F.col("home_sp_id").alias("sp_id"), F.col("away_sp_id").alias("opp_sp_id"),
        ),
        F.struct(
            F.lit("away").alias("side"), F.col("away_team").alias("team"),
            F.col("away_sp_id").alias("sp_id"), F.col("home_sp_id").alias("opp_sp_id"),
        ),
    )
    return games.select("game_id", "game_date", "season", F.inline(sides))


def label_games(games: DataFrame) -> DataFrame:
    """target_home_win: 1 for a home win, 0 otherwise (ties too), null without scores."""
    won = F.when(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
        (F.col("home_score") > F.col("away_score")).cast("int"),
    )
    return games.select("game_id", "game_date", won.alias("target_home_win"))


# ---------------------------------------------------------------- starters


def starter_lines(pitcher_logs: DataFrame) -> DataFrame:
    return pitcher_logs.where(F.col("role") == "SP")


def starter_daily_form(pitcher_logs: DataFrame) -> DataFrame:
    """Per pitcher, season and start day: trailing 30-day FIP and 14-day K-BB rate from
    earlier days only (starts of the same day never count)."""
    daily = daily_totals(
        starter_lines(pitcher_logs),
        ["pitcher_id", "season"],
        "game_date",
        {
            "hr": F.sum("home_runs_allowed"),
            "bb": F.sum("walks"),
            "k": F.sum("strikeouts"),
            "ip": exact_sum(F.col("innings_pitched")),
            "bf": F.sum("batters_faced"),
        },
    )
    keys = ["pitcher_id", "season"]
    fip_sums = {"hr30": "hr", "bb30": "bb", "k30": "k", "ip30": "ip"}
    kbb_sums = {"k14": "k", "bb14": "bb", "bf14": "bf"}
    w30 = trailing_sums(daily, keys, "game_date", fip_sums, schemas.SP_FIP_DAYS)
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_day"))
        .rangeBetween(-schemas.SP_K_BB_DAYS, -1)
    )
    both = w30.select(
        "*", *[F.sum(src).over(w).alias(out) for out, src in kbb_sums.items()]
    )
    return both.select(
        "pitcher_id", "season", "game_date",
        fip(F.col("hr30"), F.col("bb30"), F.col("k30"), F.col("ip30").cast("double")).alias(
            "sp_fip_30d"
        ),
        ratio(F.col("k14") - F.col("bb14"), F.col("bf14")).alias("sp_k_minus_bb_14d"),
    )


def sp_fip_30d(pitcher_logs: DataFrame) -> DataFrame:
    """Each start's trailing 30-day FIP of its pitcher; repeated lines repeat."""
    form = starter_daily_form(pitcher_logs).select(
        "pitcher_id", "season", "game_date", "sp_fip_30d"
    )
    return starter_lines(pitcher_logs).select(
        "pitcher_id", "game_id", "game_date", "season"
    ).join(form, ["pitcher_id", "season", "game_date"], "left").select(
        "pitcher_id", "game_id", "game_date", "season", "sp_fip_30d"
    )


def sp_k_minus_bb_14d(pitcher_logs: DataFrame) -> DataFrame:
    """Each start's trailing 14-day (K - BB) / BF of its pitcher."""
    form = starter_daily_form(pitcher_logs).select(
        "pitcher_id", "season", "game_date", "sp_k_minus_bb_14d"
    )
    return starter_lines(pitcher_logs).select(
        "pitcher_id", "game_id", "game_date", "season"
    ).join(form, ["pitcher_id", "season", "game_date"], "left").select(
        "pitcher_id", "game_id", "game_date", "season", "sp_k_minus_bb_14d"
    )


def _distinct_starts(pitcher_logs: DataFrame) -> DataFrame:
    """Distinct start lines with their number of copies; the lag runs on these, so a
    pile of repeated rows never lands in one window partition."""
    starts = starter_lines(pitcher_logs).groupBy(
        "pitcher_id", "season", "game_date", "game_id", "pitches"
    ).agg(F.count(F.lit(1)).alias("_copies"), F.max("handedness").alias("_hand"))
    w = Window.partitionBy("pitcher_id", "season").orderBy(
        day_number(F.col("game_date")), F.col("game_id"), F.col("pitches")
    )
    return starts.select(
        "*",
        F.coalesce(
            F.datediff(F.to_date("game_date"), F.to_date(F.lag("game_date").over(w))),
            F.lit(schemas.DEFAULT_REST_DAYS),
        ).cast("bigint").alias("_first_rest"),
        F.coalesce(F.lag("pitches").over(w), F.lit(schemas.DEFAULT_PITCH_COUNT))
        .cast("bigint")
        .alias("_first_last"),
    )


def sp_rest_and_workload(pitcher_logs: DataFrame) -> DataFrame:
    """Days since the pitcher's previous start (5 if none) and that start's pitch count
    (90 if none).  The second copy of a repeated line follows the first: rest 0."""
    starts = _distinct_starts(pitcher_logs)
    copies = starts.select(
        "*", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy")
    )
    first = F.col("_copy") == 1
    return copies.select(
        "pitcher_id", "game_id", "game_date", "season",
        F.when(first, F.col("_first_rest")).otherwise(F.lit(0).cast("bigint")).alias(
            "sp_rest_days"
        ),
        F.when(first, F.col("_first_last")).otherwise(F.col("pitches")).alias(
            "sp_last_pitch_count"
        ),
    )


def season_siera(pitcher_stats: DataFrame) -> DataFrame:
    """One SIERA per pitcher and season; a traded pitcher's several rows are reduced to
    one value."""
    return pitcher_stats.groupBy("pitcher_id", "season").agg(F.max("siera").alias("sp_sierra_std"))


def attach_siera(pitcher_logs: DataFrame, pitcher_stats: DataFrame) -> DataFrame:
    """Each starting line with the provider season SIERA, once per matching stats row."""
    stats = pitcher_stats.select("pitcher_id", "season", F.col("siera").alias("sp_sierra_std"))
    return starter_lines(pitcher_logs).select(
        "pitcher_id", "game_id", "game_date", "season"
    ).join(stats, ["season", "pitcher_id"], "left").select(
        "pitcher_id", "game_id", "game_date", "season", "sp_sierra_std"
    )


def starter_state(pitcher_logs: DataFrame, pitcher_stats: DataFrame) -> DataFrame:
    """Per start: the six starter features as they stood entering that start."""
    starts = _distinct_starts(pitcher_logs).select(
        "pitcher_id", "season", "game_date", "game_id",
        F.col("_hand").alias("sp_handedness"),
        F.col("_first_rest").alias("sp_rest_days"),
        F.col("_first_last").alias("sp_last_pitch_count"),
        F.col("pitches").alias("_start_pitches"),
    )
    form = starter_daily_form(pitcher_logs)
    return starts.join(form, ["pitcher_id", "season", "game_date"], "left").join(
        season_siera(pitcher_stats), ["pitcher_id", "season"], "left"
    )


def attach_starter_form(sides: DataFrame, state: DataFrame) -> DataFrame:
    """As-of join: each side's starter's latest start on or before the game date, by
    (date, game id, pitch count) so that a corrected second line of one start is
    chosen the same way every run.  A blank starter id, or no such start, leaves all
    six values null."""
    probe = sides.withColumn(
        "pitcher_id", F.when(F.col("sp_id") != "", F.col("sp_id"))
    )
    found = asof_join_backward(
        probe, state, ["pitcher_id", "season"], "game_date", ["game_id", "_start_pitches"],
        schemas.STARTER_COLUMNS,
    )
    return found.drop("pitcher_id")


def pitcher_hands(pitcher_logs: DataFrame) -> DataFrame:
    """Per pitcher and season, the hand on the latest start by (date, game id)."""
    return starter_lines(pitcher_logs).groupBy("pitcher_id", "season").agg(
        F.max_by("handedness", F.struct("game_date", "game_id")).alias("hand")
    )


def _hand_of(sides: DataFrame, hands: DataFrame, id_col: str, out: str) -> DataFrame:
    lookup = hands.select(F.col("pitcher_id").alias(id_col), "season", F.col("hand").alias(out))
    return sides.join(lookup, [id_col, "season"], "left").withColumn(
        out, F.coalesce(F.col(out), F.lit("R"))
    )


# ---------------------------------------------------------------- offense


def team_daily_batting(team_batting: DataFrame) -> DataFrame:
    """Per team, season and batting day: trailing 14-day K rate and isolated power."""
    daily = daily_totals(
        team_batting, ["team", "season"], "game_date",
        {
            "k": F.sum("strikeouts"), "pa": F.sum("plate_appearances"),
            "d2": F.sum("doubles"), "d3": F.sum("triples"), "hr": F.sum("home_runs"),
            "ab": F.sum("at_bats"),
        },
    )
    sums = {"k14": "k", "pa14": "pa", "d214": "d2", "d314": "d3", "hr14": "hr", "ab14": "ab"}
    w = trailing_sums(daily, ["team", "season"], "game_date", sums, schemas.TEAM_BATTING_DAYS)
    return w.select(
        "team", "season", "game_date",
        ratio(F.col("k14"), F.col("pa14")).alias("team_k_pct_14d"),
        ratio(F.col("d214") + 2 * F.col("d314") + 3 * F.col("hr14"), F.col("ab14")).alias(
            "team_iso_14d"
        ),
    )


def team_batting_14d(team_batting: DataFrame) -> DataFrame:
    """Each batting line with its team's trailing 14-day K rate and isolated power."""
    state = team_daily_batting(team_batting)
    return team_batting.select("team", "game_id", "game_date", "season").join(
        state, ["team", "season", "game_date"], "left"
    ).select("team", "game_id", "game_date", "season", "team_k_pct_14d", "team_iso_14d")


def trailing_strikeouts_14d(team_batting: DataFrame) -> DataFrame:
    """Each batting line with its team's strikeouts over the 14 days before its date."""
    out = trailing_window_sums(
        team_batting, ["team", "season"], "game_date",
        {"k_sum_14d": F.sum("strikeouts")}, schemas.TEAM_BATTING_DAYS,
    )
    return out.select(
        "team", "game_id", "game_date", "season",
        F.coalesce(F.col("k_sum_14d"), F.lit(0)).cast("bigint").alias("k_sum_14d"),
    )


def attach_team_batting(sides: DataFrame, team_batting: DataFrame) -> DataFrame:
    """As-of join: each side's team batting state of its latest batting day on or before
    the game date (an upcoming game sees the state entering the previous game)."""
    return asof_join_backward(
        sides, team_daily_batting(team_batting), ["team", "season"], "game_date",
        ["game_date"], ["team_k_pct_14d", "team_iso_14d"],
    )


def platoon_lookup(splits: DataFrame) -> DataFrame:
    """One split row per (team, season, hand); several matching rows are reduced to one."""
    return splits.groupBy("team", "season", "vs_hand").agg(
        F.max(F.struct("wrc_plus", "woba")).alias("_split")
    ).select(
        "team", "season", "vs_hand",
        F.col("_split.wrc_plus").alias("team_wrc_plus_14d_split"),
        F.col("_split.woba").alias("team_woba_std_split"),
    )


def attach_platoon(sides: DataFrame, splits: DataFrame) -> DataFrame:
    """Each side's season split against the opposing starter's hand (`opp_hand`)."""
    lookup = platoon_lookup(splits).withColumnRenamed("vs_hand", "opp_hand")
    return sides.join(lookup, ["team", "season", "opp_hand"], "left")


# ---------------------------------------------------------------- bullpen


def daily_bullpen_totals(pitcher_logs: DataFrame) -> DataFrame:
    """Relief pitching summed per team, season and day; the blank team is a group."""
    relief = pitcher_logs.where(F.col("role").isin(*schemas.RELIEF_ROLES))
    daily = daily_totals(
        relief, ["team", "season"], "game_date",
        {
            "pitches": F.sum("pitches"), "home_runs": F.sum("home_runs_allowed"),
            "walks": F.sum("walks"), "strikeouts": F.sum("strikeouts"),
            "innings": exact_sum(F.col("innings_pitched")),
        },
    )
    return daily.withColumn("innings", F.col("innings").cast("double"))


def bullpen_daily_state(pitcher_logs: DataFrame) -> DataFrame:
    """Per team day with relief work: pitches over the prior 3 days and FIP over 14."""
    daily = daily_totals(
        pitcher_logs.where(F.col("role").isin(*schemas.RELIEF_ROLES)),
        ["team", "season"], "game_date",
        {
            "p": F.sum("pitches"), "hr": F.sum("home_runs_allowed"), "bb": F.sum("walks"),
            "k": F.sum("strikeouts"), "ip": exact_sum(F.col("innings_pitched")),
        },
    )
    keys = ["team", "season"]
    w3 = trailing_sums(daily, keys, "game_date", {"p3": "p"}, schemas.BULLPEN_PITCH_DAYS)
    w14 = Window.partitionBy(*keys).orderBy(F.col("_day")).rangeBetween(
        -schemas.BULLPEN_FIP_DAYS, -1
    )
    both = w3.select(
        "*", *[F.sum(c).over(w14).alias(f"{c}14") for c in ["hr", "bb", "k", "ip"]]
    )
    return both.select(
        "team", "season", "game_date",
        F.coalesce(F.col("p3"), F.lit(0)).cast("bigint").alias("bullpen_pitch_count_3d"),
        fip(F.col("hr14"), F.col("bb14"), F.col("k14"), F.col("ip14").cast("double")).alias(
            "bullpen_xfip_14d"
        ),
    )


def closer_unavailable_days(pitcher_logs: DataFrame) -> DataFrame:
    """(team, season, day) whose two previous days both had a closer pitching.

    Closer days are distinct per team and day, so the lag runs over at most one row per
    calendar day: two consecutive closer days x - 1, x make day x + 1 unavailable."""
    days = (
        pitcher_logs.where(
            F.col("role").isin(*schemas.RELIEF_ROLES) & F.coalesce(F.col("is_closer"), F.lit(False))
        )
        .select("team", "season", day_number(F.col("game_date")).alias("_day"))
        .distinct()
    )
    w = Window.partitionBy("team", "season").orderBy("_day")
    gaps = days.withColumn("_gap", F.col("_day") - F.lag("_day").over(w))
    return gaps.where(F.col("_gap") == 1).select(
        "team", "season",
        F.date_format(F.date_from_unix_date(F.col("_day") + 1), "yyyy-MM-dd").alias("game_date"),
        F.lit(1).alias("closer_unavailable"),
    )


def attach_bullpen(sides: DataFrame, pitcher_logs: DataFrame) -> DataFrame:
    """Exact (team, season, date) lookups: bullpen state (0 pitches and null FIP on days
    without relief work) and the closer flag (0 unless unavailable)."""
    state = bullpen_daily_state(pitcher_logs)
    closers = closer_unavailable_days(pitcher_logs)
    keys = ["team", "season", "game_date"]
    return (
        sides.join(state, keys, "left")
        .join(closers, keys, "left")
        .withColumn(
            "bullpen_pitch_count_3d",
            F.coalesce(F.col("bullpen_pitch_count_3d"), F.lit(0).cast("bigint")),
        )
        .withColumn("closer_unavailable", F.coalesce(F.col("closer_unavailable"), F.lit(0)))
    )


# ---------------------------------------------------------------- context


def timezone_changes_7d(schedules: DataFrame) -> DataFrame:
    """Per team date: whether the venue's zone changed from the previous row (0 when
    either is null), and the number of changes in the seven days before.  Both windows read
    the rows in one order, so a task holds them sorted once."""
    dated = schedules.select("team", "game_date", "season", "venue_tz", day_number(F.col("game_date")).alias("_day"))
    w = Window.partitionBy("team", "season").orderBy("_day", "game_date")
    prev = F.lag("venue_tz").over(w)
    flagged = dated.select(
        "team", "game_date", "season", "_day",
        F.coalesce(F.col("venue_tz") != prev, F.lit(False)).cast("int").alias("tz_change"),
    )
    out = trailing_sums(
        flagged, ["team", "season"], "game_date", {"travel_fatigue": "tz_change"},
        schemas.TRAVEL_DAYS,
    )
    return out.select(
        "team", "game_date", "season", "tz_change",
        F.coalesce(F.col("travel_fatigue"), F.lit(0)).cast("int").alias("travel_fatigue"),
    )


def attach_travel(sides: DataFrame, schedules: DataFrame) -> DataFrame:
    tz = timezone_changes_7d(schedules).select("team", "season", "game_date", "travel_fatigue")
    return sides.join(tz, ["team", "season", "game_date"], "left").withColumn(
        "travel_fatigue", F.coalesce(F.col("travel_fatigue"), F.lit(0))
    )


def attach_park_factors(games: DataFrame, parks: DataFrame) -> DataFrame:
    """Park factors by exact venue name; unmatched or null factors are 1.0."""
    out = games.join(parks, "venue_name", "left")
    return out.withColumn(
        "park_factor_runs", F.coalesce(F.col("park_factor_runs"), F.lit(1.0))
    ).withColumn("park_factor_hr", F.coalesce(F.col("park_factor_hr"), F.lit(1.0)))


def attach_weather(games: DataFrame, game_weather: DataFrame) -> DataFrame:
    """Game weather by game id; a game without a weather row reads 72 F, 0 mph, 'None'."""
    w = game_weather.select(
        "game_id",
        F.col("temp_f").alias("weather_temp_f"),
        F.col("wind_mph").alias("weather_wind_mph"),
        F.col("wind_dir").alias("weather_wind_dir"),
    )
    return (
        games.join(w, "game_id", "left")
        .withColumn("weather_temp_f", F.coalesce("weather_temp_f", F.lit(schemas.DEFAULT_TEMP_F)))
        .withColumn(
            "weather_wind_mph", F.coalesce("weather_wind_mph", F.lit(schemas.DEFAULT_WIND_MPH))
        )
        .withColumn(
            "weather_wind_dir", F.coalesce("weather_wind_dir", F.lit(schemas.DEFAULT_WIND_DIR))
        )
    )


# ---------------------------------------------------------------- composed rows


def _sided(values: list[str]) -> list[Column]:
    return [F.col(f"home_{v}") for v in values] + [F.col(f"away_{v}") for v in values]


def starter_features(games, pitcher_logs, pitcher_stats) -> DataFrame:
    sides = attach_starter_form(game_sides(games), starter_state(pitcher_logs, pitcher_stats))
    return team_sides_to_games(sides, "game_id", schemas.STARTER_COLUMNS)


def offense_features(games, pitcher_logs, team_batting, splits) -> DataFrame:
    sides = _hand_of(game_sides(games), pitcher_hands(pitcher_logs), "opp_sp_id", "opp_hand")
    sides = attach_platoon(attach_team_batting(sides, team_batting), splits)
    return team_sides_to_games(sides, "game_id", schemas.OFFENSE_COLUMNS)


def bullpen_features(games, pitcher_logs) -> DataFrame:
    sides = attach_bullpen(game_sides(games), pitcher_logs)
    return team_sides_to_games(sides, "game_id", schemas.BULLPEN_COLUMNS)


def context_features(games, parks, game_weather, schedules) -> DataFrame:
    travel = team_sides_to_games(
        attach_travel(game_sides(games), schedules), "game_id", ["travel_fatigue"]
    )
    ctx = attach_weather(attach_park_factors(games, parks), game_weather).select(
        "game_id", "park_factor_runs", "park_factor_hr", "weather_temp_f",
        "weather_wind_mph", "weather_wind_dir",
    )
    return ctx.join(travel, "game_id", "left").select(
        "game_id", *schemas.CONTEXT_COLUMNS
    ).withColumn(
        "home_travel_fatigue", F.coalesce(F.col("home_travel_fatigue"), F.lit(0))
    ).withColumn("away_travel_fatigue", F.coalesce(F.col("away_travel_fatigue"), F.lit(0)))


def attach_sp_handedness(games, pitcher_logs) -> DataFrame:
    """Each game's two starters' hands for the platoon lookup; unknown hands are 'R'."""
    sides = _hand_of(game_sides(games), pitcher_hands(pitcher_logs), "sp_id", "sp_hand")
    return team_sides_to_games(sides, "game_id", ["sp_hand"])


def attach_platoon_splits(games, pitcher_logs, splits) -> DataFrame:
    sides = _hand_of(game_sides(games), pitcher_hands(pitcher_logs), "opp_sp_id", "opp_hand")
    return team_sides_to_games(
        attach_platoon(sides, splits), "game_id",
        ["team_wrc_plus_14d_split", "team_woba_std_split"],
    )


def closer_unavailable(games, pitcher_logs) -> DataFrame:
    closers = closer_unavailable_days(pitcher_logs)
    return (
        games_to_team_sides(games)
        .join(closers, ["team", "season", "game_date"], "left")
        .select(
            "game_id", "side", "team",
            F.coalesce(F.col("closer_unavailable"), F.lit(0)).alias("closer_unavailable"),
        )
    )


def game_features(
    games: DataFrame,
    pitcher_logs: DataFrame,
    team_batting: DataFrame,
    schedules: DataFrame,
    pitcher_stats: DataFrame,
    splits: DataFrame,
    parks: DataFrame,
    game_weather: DataFrame,
    on_date: str | None = None,
) -> DataFrame:
    """One row per game: 12 starter, 8 offense, 6 bullpen and 7 context features, then
    the label.  All side-level parts attach to the same side rows and are pivoted once.
    `on_date` filters only after every window has seen all earlier days."""
    sides = game_sides(games)
    sides = _hand_of(sides, pitcher_hands(pitcher_logs), "opp_sp_id", "opp_hand")
    sides = attach_starter_form(sides, starter_state(pitcher_logs, pitcher_stats))
    sides = attach_team_batting(sides, team_batting)
    sides = attach_platoon(sides, splits)
    sides = attach_bullpen(sides, pitcher_logs)
    sides = attach_travel(sides, schedules)
    side_values = (
        schemas.STARTER_COLUMNS + schemas.OFFENSE_COLUMNS + schemas.BULLPEN_COLUMNS
        + ["travel_fatigue"]
    )
    pivoted = team_sides_to_games(sides, "game_id", side_values)
    per_game = attach_weather(attach_park_factors(games, parks), game_weather)
    label = F.when(
        F.col("home_score").isNotNull() & F.col("away_score").isNotNull(),
        (F.col("home_score") > F.col("away_score")).cast("int"),
    )
    per_game = per_game.select(
        "game_id", "game_date", "park_factor_runs", "park_factor_hr", "weather_temp_f",
        "weather_wind_mph", "weather_wind_dir", label.alias("target_home_win"),
    )
    rows = per_game.join(pivoted, "game_id", "left").select(
        *schemas.GAME_FEATURE_COLUMNS
    ).withColumn(
        "home_travel_fatigue", F.coalesce(F.col("home_travel_fatigue"), F.lit(0))
    ).withColumn(
        "away_travel_fatigue", F.coalesce(F.col("away_travel_fatigue"), F.lit(0))
    ).withColumn(
        "home_bullpen_pitch_count_3d",
        F.coalesce(F.col("home_bullpen_pitch_count_3d"), F.lit(0).cast("bigint")),
    ).withColumn(
        "away_bullpen_pitch_count_3d",
        F.coalesce(F.col("away_bullpen_pitch_count_3d"), F.lit(0).cast("bigint")),
    ).withColumn(
        "home_closer_unavailable", F.coalesce(F.col("home_closer_unavailable"), F.lit(0))
    ).withColumn(
        "away_closer_unavailable", F.coalesce(F.col("away_closer_unavailable"), F.lit(0))
    )
    if on_date is not None:
        rows = rows.where(F.col("game_date") == on_date)
    return rows.select(*schemas.GAME_FEATURE_COLUMNS)
