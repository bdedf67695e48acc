"""Table-level jobs.

Each job takes a SparkSession and the directory that holds the input tables
(`<dir>/<name>.parquet`) and returns a lazy DataFrame; jobs that maintain stored
tables write them under a fresh folder of the cluster's shared checkpoint location
and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout import schemas
from dugout.operators.reshape import games_to_team_sides as unpivot_sides
from dugout.operators.reshape import LANDED, keep_last
from dugout.operators.temporal import asof_join_backward
from dugout.plans import features as feat
from dugout.plans import ingest, snapshots, weather
from dugout.sources.tables import checkpointed, read_table, scan_season_tables, table_path


STORED_TABLES = {"game_logs", "pitcher_game_logs", "team_batting", "schedules"}


class Inputs:
    """The tables of one directory, read with their declared schemas, and the lookups
    derived from the provider exports and landed feeds."""

    def __init__(
        self, spark: SparkSession, root: str, store: str | None = None, seasons: list[int] | None = None
    ):
        self.spark = spark
        self.root = root
        self.store = store
        self.seasons = seasons

    def table(self, name: str) -> DataFrame:
        """A table of the store when one is given and holds it, else of the root.  Of stored
        tables, only the given seasons are read."""
        if name not in STORED_TABLES:
            return read_table(self.spark, self.root, name)
        rows = read_table(self.spark, self.store or self.root, name)
        return rows if self.seasons is None else rows.where(F.col("season").isin(*self.seasons))

    def export(self, name: str) -> DataFrame:
        """Provider exports keep their own headers, so their Parquet schema is used."""
        return self.spark.read.parquet(table_path(self.root, name))

    @cached_property
    def games(self) -> DataFrame:
        return self.table("game_logs")

    @cached_property
    def pitcher_logs(self) -> DataFrame:
        return self.table("pitcher_game_logs")

    @cached_property
    def team_batting(self) -> DataFrame:
        return self.table("team_batting")

    @cached_property
    def schedules(self) -> DataFrame:
        return self.table("schedules")

    @cached_property
    def pitcher_stats(self) -> DataFrame:
        return snapshots.harmonize_pitcher_stats(self.export("pitching_export"))[0]

    @cached_property
    def splits(self) -> DataFrame:
        return snapshots.build_batting_splits(self.export("batting_export"))

    @cached_property
    def parks(self) -> DataFrame:
        return snapshots.normalize_park_factors(self.export("park_export"))

    @cached_property
    def game_weather(self) -> DataFrame:
        return weather.build_game_weather(
            self.games, self.table("venue_feed"), self.table("observations")
        )


class StoredInputs:
    """The eight stored tables of a season store, as feature jobs read them."""

    def __init__(self, spark: SparkSession, store: str):
        (
            self.games, self.pitcher_logs, self.team_batting, self.schedules,
            self.pitcher_stats, self.splits, self.parks, self.game_weather,
        ) = (
            read_table(spark, store, name)
            for name in (
                "game_logs", "pitcher_game_logs", "team_batting", "schedules",
                "pitcher_stats", "team_batting_splits", "park_factors", "weather",
            )
        )


def _upserted(spark: SparkSession, name: str, rows: DataFrame, store: str | None) -> DataFrame:
    """Upsert built rows into a table of `store` (a new one by default) and return them."""
    from dugout.sources.tables import upsert_table, work_dir

    rows = checkpointed(rows)
    upsert_table(spark, store or work_dir(spark, "store"), name, rows, schemas.TABLE_KEYS[name])
    return rows.drop(LANDED)


def _replaced(spark: SparkSession, name: str, rows: DataFrame, store: str | None) -> DataFrame:
    """Replace the seasons of a provider snapshot in `store` (a new one by default)."""
    from dugout.sources.tables import replace_season_snapshot, work_dir

    rows = checkpointed(rows)
    replace_season_snapshot(spark, store or work_dir(spark, "store"), name, rows, schemas.table_schema(name))
    return rows


# ------------------------------------------------------------------ ingestion


def flatten_probable_pitchers(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_probable_pitchers(Inputs(spark, root).table("probable_feed"))


def build_game_logs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    i = Inputs(spark, root)
    rows = ingest.build_game_logs(i.table("game_feed"), i.table("probable_feed"))
    return _upserted(spark, "game_logs", rows, store)


def build_team_schedules(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    rows = ingest.build_team_schedules(Inputs(spark, root).table("game_feed"))
    return _upserted(spark, "schedules", rows, store)


def _completed_boxes(i: Inputs) -> DataFrame:
    return ingest.completed_game_boxscores(i.table("game_feed"), i.table("boxscores"))


def completed_game_boxscores(spark: SparkSession, root: str) -> DataFrame:
    return _completed_boxes(Inputs(spark, root)).select(
        "game_id", "game_date", "season", "batch_id", "pos"
    )


def flatten_pitcher_lines(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    rows = ingest.flatten_pitcher_lines(_completed_boxes(Inputs(spark, root)))
    return _upserted(spark, "pitcher_game_logs", rows, store)


def flatten_team_batting(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    rows = ingest.flatten_team_batting(_completed_boxes(Inputs(spark, root)))
    return _upserted(spark, "team_batting", rows, store)


def harmonize_pitcher_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _replaced(spark, "pitcher_stats", Inputs(spark, root).pitcher_stats, store)


def build_batting_splits(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    return _replaced(spark, "team_batting_splits", Inputs(spark, root).splits, store)


def normalize_park_factors(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from dugout.sources.tables import replace_whole_table, work_dir

    rows = checkpointed(Inputs(spark, root).parks)
    store = store or work_dir(spark, "store")
    replace_whole_table(spark, store, "park_factors", rows, schemas.table_schema("park_factors"))
    return rows


def crosswalk_pitcher_stats(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Season pitching stats under league pitcher ids, stored by season; export rows without
    a league id go to the table `unmapped_pitcher_stats` beside them."""
    from dugout.sources.tables import replace_season_snapshot, work_dir

    i = Inputs(spark, root)
    store = store or work_dir(spark, "store")
    mapped, unmapped = snapshots.crosswalk_pitcher_stats(i.export("pitching_export"), i.table("pitcher_register"))
    schema = schemas.table_schema("pitcher_stats")
    replace_season_snapshot(spark, store, "unmapped_pitcher_stats", unmapped, schema)
    return _replaced(spark, "pitcher_stats", mapped, store)


def fill_pitcher_handedness(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Stored pitcher lines with missing hands filled from the pitcher register, written back.
    Without a `store` that holds the lines, they come from the root and go to a new one."""
    from dugout.sources.tables import work_dir, write_seasons

    i = Inputs(spark, root, store)
    rows = checkpointed(ingest.fill_pitcher_handedness(i.pitcher_logs, i.table("pitcher_register")))
    write_seasons(spark, rows, store or work_dir(spark, "store"), "pitcher_game_logs")
    return rows


def audit_landed_games(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return ingest.audit_landed_games(i.table("game_feed"), i.table("probable_feed"), i.table("boxscores"))


def upsert_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Each game's latest landed schedule row."""
    return keep_last(Inputs(spark, root).table("game_feed"), ["game_id"], ["batch_id", "pos"])


def ingest_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_coverage(Inputs(spark, root).table("game_feed"))


def normalize_team_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct team value of the landed feeds, provider exports and stored tables with its code."""
    i = Inputs(spark, root)
    return ingest.normalize_team_codes({
        "game_feed": (i.table("game_feed"), ["home_name", "away_name"]),
        "boxscores": (i.table("boxscores"), ["teamInfo.home.abbreviation", "teamInfo.away.abbreviation"]),
        "batting_export": (i.export("batting_export"), ["team"]),
        "pitching_export": (i.export("pitching_export"), ["team"]),
        "game_logs": (i.games, ["home_team", "away_team"]),
        "pitcher_game_logs": (i.pitcher_logs, ["team"]),
        "team_batting": (i.team_batting, ["team"]),
        "schedules": (i.schedules, ["team"]),
    }, i.table("team_aliases"))


def scan_season_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_season_tables(spark, root)


# ------------------------------------------------------------------ weather


def flatten_venue_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return weather.flatten_venue_coordinates(Inputs(spark, root).table("venue_feed"))


def normalize_weather(spark: SparkSession, root: str) -> DataFrame:
    return weather.normalize_weather(Inputs(spark, root).table("observations"))


def build_game_weather(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).game_weather.drop("season")


def first_pitch_weather(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return weather.first_pitch_weather(
        i.table("game_feed"), i.table("venue_feed"), i.table("hourly_observations"), i.table("park_orientation")
    )


def attach_weather(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.attach_weather(i.games, i.game_weather).select(
        "game_id", "weather_temp_f", "weather_wind_mph", "weather_wind_dir"
    )


# ------------------------------------------------------------------ windows


def trailing_window_sums(spark: SparkSession, root: str) -> DataFrame:
    return feat.trailing_strikeouts_14d(Inputs(spark, root).team_batting)


def sp_fip_30d(spark: SparkSession, root: str) -> DataFrame:
    return feat.sp_fip_30d(Inputs(spark, root).pitcher_logs)


def sp_k_minus_bb_14d(spark: SparkSession, root: str) -> DataFrame:
    return feat.sp_k_minus_bb_14d(Inputs(spark, root).pitcher_logs)


def sp_rest_and_workload(spark: SparkSession, root: str) -> DataFrame:
    return feat.sp_rest_and_workload(Inputs(spark, root).pitcher_logs)


def team_batting_14d(spark: SparkSession, root: str) -> DataFrame:
    return feat.team_batting_14d(Inputs(spark, root).team_batting)


def daily_bullpen_totals(spark: SparkSession, root: str) -> DataFrame:
    return feat.daily_bullpen_totals(Inputs(spark, root).pitcher_logs).select(
        "team", "season", "game_date", "pitches", "home_runs", "walks", "strikeouts", "innings"
    )


def bullpen_pitch_count_3d(spark: SparkSession, root: str) -> DataFrame:
    return feat.bullpen_daily_state(Inputs(spark, root).pitcher_logs).select(
        "team", "season", "game_date", "bullpen_pitch_count_3d"
    )


def bullpen_fip_14d(spark: SparkSession, root: str) -> DataFrame:
    return feat.bullpen_daily_state(Inputs(spark, root).pitcher_logs).select(
        "team", "season", "game_date", "bullpen_xfip_14d"
    )


def timezone_changes_7d(spark: SparkSession, root: str) -> DataFrame:
    return feat.timezone_changes_7d(Inputs(spark, root).schedules)


# ------------------------------------------------------------------ joins and sides


def games_to_team_sides(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_sides(Inputs(spark, root).games)


def team_sides_to_games(spark: SparkSession, root: str) -> DataFrame:
    """Home and away batting lines of each game side by side; both sides required."""
    i = Inputs(spark, root)
    lines = i.team_batting.select("game_id", "team", "at_bats", "hits").distinct()
    sides = unpivot_sides(i.games).join(lines, ["game_id", "team"], "inner")
    pivoted = feat.team_sides_to_games(sides, "game_id", ["at_bats", "hits"])
    return pivoted.where(
        F.col("home_at_bats").isNotNull() & F.col("away_at_bats").isNotNull()
    ).select("game_id", "home_at_bats", "away_at_bats", "home_hits", "away_hits")


def asof_join_backward_job(spark: SparkSession, root: str) -> DataFrame:
    """Each game side with its team's latest 14-day batting state on or before the game
    date, matched per batting line by (date, game id)."""
    i = Inputs(spark, root)
    right = feat.team_batting_14d(i.team_batting)
    left = unpivot_sides(i.games)
    out = asof_join_backward(
        left, right, ["team", "season"], "game_date", ["game_id"],
        ["team_k_pct_14d", "team_iso_14d"],
    )
    return out.select("game_id", "side", "team", "team_k_pct_14d", "team_iso_14d")


def attach_sp_handedness(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.attach_sp_handedness(i.games, i.pitcher_logs)


def attach_siera(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.attach_siera(i.pitcher_logs, i.pitcher_stats)


def attach_platoon_splits(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.attach_platoon_splits(i.games, i.pitcher_logs, i.splits)


def closer_unavailable(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.closer_unavailable(i.games, i.pitcher_logs)


def attach_park_factors(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.attach_park_factors(i.games, i.parks).select(
        "game_id", "park_factor_runs", "park_factor_hr"
    )


def attach_travel_fatigue(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    sides = feat.attach_travel(feat.game_sides(i.games), i.schedules)
    out = feat.team_sides_to_games(sides, "game_id", ["travel_fatigue"])
    return out.select(
        "game_id",
        F.col("home_travel_fatigue").cast("int"), F.col("away_travel_fatigue").cast("int"),
    )


def label_games(spark: SparkSession, root: str) -> DataFrame:
    return feat.label_games(Inputs(spark, root).games)


# ------------------------------------------------------------------ feature parts


def starter_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    out = feat.starter_features(i.games, i.pitcher_logs, i.pitcher_stats)
    return out.select("game_id", *schemas.sided(schemas.STARTER_COLUMNS))


def offense_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    out = feat.offense_features(i.games, i.pitcher_logs, i.team_batting, i.splits)
    return out.select("game_id", *schemas.sided(schemas.OFFENSE_COLUMNS))


def bullpen_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.bullpen_features(i.games, i.pitcher_logs).select(
        "game_id", *schemas.sided(schemas.BULLPEN_COLUMNS)
    )


def context_features(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return feat.context_features(i.games, i.parks, i.game_weather, i.schedules)


def compute_game_features(i: Inputs | StoredInputs, on_date: str | None = None) -> DataFrame:
    return feat.game_features(
        i.games, i.pitcher_logs, i.team_batting, i.schedules, i.pitcher_stats, i.splits,
        i.parks, i.game_weather, on_date=on_date,
    )


def dated_game_features(i: Inputs, dates: list[str]) -> DataFrame:
    """Feature rows of the games on some dates.  Only the seasons of those games are read, as no
    window or lookup reaches back into another one."""
    ids = i.games.where(F.col("game_date").isin(*dates)).select("game_id").distinct()
    games = i.games.join(F.broadcast(ids), "game_id", "left_semi")
    seasons = [r["season"] for r in games.select("season").distinct().collect()]
    needed = Inputs(i.spark, i.root, i.store, seasons)
    needed.games = games
    return compute_game_features(needed).where(F.col("game_date").isin(*dates))


def game_features(spark: SparkSession, root: str) -> DataFrame:
    """The flagship job: one feature row per stored game with its home-win label."""
    return compute_game_features(Inputs(spark, root))


# ------------------------------------------------------------------ stored tables


def daily_dates(today: str | None = None) -> list[str]:
    """Yesterday and today of a daily run; today defaults to the current date."""
    day = dt.date.fromisoformat(today) if today else dt.date.today()
    return [(day - dt.timedelta(days=1)).isoformat(), day.isoformat()]


def ingest_range(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the four game tables of a store (seeded from the root's stored tables)
    with every landed payload in the root, and return the pitcher table."""
    from dugout.plans import loading
    from dugout.sources.tables import work_dir

    i = Inputs(spark, root)
    if store is None:
        store = work_dir(spark, "store")
        loading.import_tables(spark, root, store)
    loading.ingest_landed(
        spark, store, i.table("game_feed"), i.table("probable_feed"), i.table("boxscores")
    )
    return read_table(spark, store, "pitcher_game_logs")


def ingest_weather(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert per-game weather of all stored games into a season-partitioned table."""
    from dugout.plans import loading
    from dugout.sources.tables import work_dir

    i = Inputs(spark, root)
    if store is None:
        store = work_dir(spark, "store")
        loading.import_tables(spark, root, store, ["game_logs"])
    loading.ingest_weather(spark, store, i.table("venue_feed"), i.table("observations"))
    return read_table(spark, store, "weather")


def replace_season_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the pitcher-stats snapshot season by season, rewrite the latest season,
    then offer an empty snapshot for the earliest one; read the table back."""
    from dugout.sources.tables import replace_season_snapshot as replace, work_dir

    store = work_dir(spark, "snapshots")
    rows = Inputs(spark, root).pitcher_stats
    schema = schemas.table_schema("pitcher_stats")
    seasons = sorted(r["season"] for r in rows.select("season").distinct().collect())
    for season in seasons:
        replace(spark, store, "pitcher_stats", rows.where(F.col("season") == season), schema)
    if seasons:
        replace(spark, store, "pitcher_stats", rows.where(F.col("season") == seasons[-1]), schema)
        replace(spark, store, "pitcher_stats", rows.where(F.lit(False)), schema)
    return read_table(spark, store, "pitcher_stats")


def ingest_season_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    from dugout.plans import loading
    from dugout.sources.tables import work_dir

    i = Inputs(spark, root)
    store = store or work_dir(spark, "snapshots")
    return loading.ingest_season_snapshots(
        spark, store, i.export("pitching_export"), i.export("batting_export"),
        i.export("park_export"),
    )


def backfill_season(spark: SparkSession, root: str, season: int | None = None) -> DataFrame:
    """Load one season (default: the latest landed one) from landed payloads, plus its
    provider snapshots and game weather, into a store seeded from the stored tables.
    All seven-day ranges run as one distributed job; the result reports the games found,
    completed and now stored per range.  A failed snapshot fails the job after the rest."""
    from dugout.plans import loading
    from dugout.sources.tables import work_dir

    i = Inputs(spark, root)
    feed = i.table("game_feed")
    if season is None:
        season = feed.agg(F.max(F.year(F.to_date("game_date")))).first()[0]
    in_season = F.year(F.to_date("game_date")) == season
    store = work_dir(spark, "backfill")
    loading.import_tables(spark, root, store)
    box_games = feed.where(in_season).select(F.col("game_id").cast("string").alias("game_id"))
    loading.ingest_landed(
        spark, store, feed.where(in_season), i.table("probable_feed"),
        i.table("boxscores").join(box_games.distinct(), "game_id", "left_semi"),
    )
    snapshot_states = loading.ingest_season_snapshots(
        spark, store,
        i.export("pitching_export").where(F.col("season") == season),
        i.export("batting_export").where(F.col("season") == season),
        i.export("park_export"),
    )
    loading.ingest_weather(spark, store, i.table("venue_feed"), i.table("observations"), [season])
    failed = [r["snapshot"] for r in snapshot_states.where("status = 'failed'").collect()]
    if failed:
        raise RuntimeError(f"games and weather are loaded, but these snapshots failed: {', '.join(failed)}")
    stored = read_table(spark, store, "game_logs").where(F.col("season") == season)
    stored = stored.groupBy(ingest.range_start(F.to_date("game_date")).alias("range_start")).agg(
        F.count(F.lit(1)).alias("games_stored")
    )
    found = ingest.ingest_coverage(feed).where(F.col("season") == season)
    return found.join(stored, "range_start", "left").select(
        *found.columns, F.coalesce("games_stored", F.lit(0)).alias("games_stored")
    )


def rebuild_season_features(
    spark: SparkSession, root: str, season: int, store: str | None = None
) -> DataFrame:
    """Load one season from landed payloads and exports into the eight stored tables, with
    team and pitcher ids conformed, and compute its feature rows from what was stored.
    Without a `store`, the tables start empty."""
    from dugout.plans import loading
    from dugout.sources.tables import work_dir

    store = store or work_dir(spark, "rebuilt")
    i = Inputs(spark, root)
    aliases, register = i.table("team_aliases"), i.table("pitcher_register")
    feed = i.table("game_feed").where(ingest.season_of(F.col("game_date")) == season)
    feed = ingest.conformed(feed, ["home_name", "away_name"], aliases)
    built = loading.built_game_tables(feed, i.table("probable_feed"), i.table("boxscores"))
    for name in ("team_batting", "pitcher_game_logs"):
        built[name] = ingest.conformed(built[name], ["team"], aliases)
    built["pitcher_game_logs"] = ingest.fill_pitcher_handedness(built["pitcher_game_logs"], register)
    for name, rows in built.items():
        _upserted(spark, name, rows, store)

    of_season = F.col("season") == season
    stats = snapshots.crosswalk_pitcher_stats(i.export("pitching_export"), register)[0]
    _replaced(spark, "pitcher_stats", stats.where(of_season), store)
    splits = snapshots.build_batting_splits(i.export("batting_export").where(of_season))
    _replaced(spark, "team_batting_splits", ingest.conformed(splits, ["team"], aliases), store)
    normalize_park_factors(spark, root, store)
    loading.ingest_weather(spark, store, i.table("venue_feed"), i.table("observations"), [season])

    rows = checkpointed(compute_game_features(StoredInputs(spark, store)).where(F.year("game_date") == season))
    loading.refresh_features(spark, store, rows)
    return rows


def refresh_features_daily_labels(spark: SparkSession, root: str, today: str) -> DataFrame:
    """The daily feature refresh of `today` and of the next day, with the landings up to then
    ingested between: each stored game's date and label after either run, null before it was
    stored.  Games of `today` that have been played get their label in the second run."""
    from dugout.plans import loading
    from dugout.sources.feature_store import read_features
    from dugout.sources.tables import work_dir

    i = Inputs(spark, root)
    features, tables = work_dir(spark, "features"), work_dir(spark, "store")
    tomorrow = (dt.date.fromisoformat(today) + dt.timedelta(days=1)).isoformat()

    def state(run: str) -> DataFrame:
        return checkpointed(read_features(spark, features).select(
            "game_id", F.col("game_date").alias(f"{run}_date"), F.col(schemas.LABEL).alias(f"{run}_label")
        ))

    loading.refresh_features(spark, features, dated_game_features(i, daily_dates(today)))
    first = state("first")
    loading.import_tables(spark, root, tables)
    landed = F.col("batch_id") <= int(tomorrow.replace("-", ""))
    loading.ingest_landed(
        spark, tables, *(i.table(feed).where(landed) for feed in ("game_feed", "probable_feed", "boxscores"))
    )
    stored = Inputs(spark, root, store=tables)
    loading.refresh_features(spark, features, dated_game_features(stored, daily_dates(tomorrow)))
    return state("second").join(first, "game_id", "left").select(
        "game_id", "first_date", "first_label", "second_date", "second_label"
    )


def _features_store(spark: SparkSession, root: str) -> str:
    """A feature store holding every stored game's feature row."""
    from dugout.plans import loading
    from dugout.sources.tables import work_dir

    store = work_dir(spark, "features")
    loading.refresh_features(spark, store, compute_game_features(Inputs(spark, root)))
    return store


def feature_store_upsert(spark: SparkSession, root: str, today: str | None = None) -> DataFrame:
    """Write every game's feature row, then rewrite yesterday's rows as the daily run
    does, and read the store back (one row per game, doubles to six places)."""
    from dugout.plans import loading
    from dugout.sources.feature_store import read_features
    from dugout.sources.tables import work_dir

    store = work_dir(spark, "features")
    rows = checkpointed(compute_game_features(Inputs(spark, root)))
    loading.refresh_features(spark, store, rows)
    loading.refresh_features(spark, store, rows, [daily_dates(today)[0]])
    return read_features(spark, store)


def feature_store_read(spark: SparkSession, root: str, game_date: str | None = None) -> DataFrame:
    """The stored feature rows of one date (default: today of the daily run)."""
    from dugout.sources.feature_store import read_features

    store = _features_store(spark, root)
    game_date = game_date or daily_dates()[1]
    return read_features(spark, store, game_date)


def refresh_features(
    spark: SparkSession,
    root: str,
    mode: str = "daily",
    today: str | None = None,
    season: int | None = None,
    store: str | None = None,
) -> DataFrame:
    """Recompute feature rows over the season's stored history and upsert those of a season, one
    date (`today`), or yesterday plus today; return the refreshed rows as stored."""
    from dugout.plans import loading
    from dugout.sources.feature_store import read_features
    from dugout.sources.tables import work_dir

    if mode == "daily":
        dates = daily_dates(today)
    elif mode == "date":
        dates = daily_dates(today)[1:]
    elif mode == "season":
        dates = []
    else:
        raise ValueError(f"unknown refresh mode {mode!r}")
    # No window or lookup reaches back into another season.
    seasons = [season] if mode == "season" else sorted({int(d[:4]) for d in dates})
    rows = compute_game_features(Inputs(spark, root, seasons=seasons))
    if dates:
        rows = rows.where(F.col("game_date").isin(*dates))
    store = store or work_dir(spark, "features")
    loading.refresh_features(spark, store, rows)
    out = read_features(spark, store)
    if mode == "season":
        return out.where(F.col("season") == season)
    return out.where(F.col("game_date").isin(*dates))


# ------------------------------------------------------------------ model


def _stored_rows(spark: SparkSession, root: str) -> DataFrame:
    from dugout.sources.feature_store import read_features

    return read_features(spark, _features_store(spark, root))


def training_set(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import model

    return model.training_set(_stored_rows(spark, root))


def one_hot_fixed(spark: SparkSession, root: str) -> DataFrame:
    """The training rows with an indicator column per known hand and wind direction."""
    from dugout.plans import model

    return model.plain_names(model.one_hot_fixed(training_set(spark, root)))


def median_impute(
    spark: SparkSession, root: str, model_root: str | None = None, store: str | None = None
) -> DataFrame:
    """Fit the training medians, store them with the published model and read them back.
    Without a `store` of feature rows, those are computed."""
    from dugout.plans import model
    from dugout.sources.feature_store import read_features

    model_root = model_root or _models_of(spark, root)
    rows = model.training_set(read_features(spark, store or _features_store(spark, root)))
    model.publish_medians(
        spark, model_root, model.medians_dict(model.exact_medians(rows, schemas.NUMERIC_FEATURES))
    )
    _, medians = model.published_inputs(spark, model_root)
    return spark.createDataFrame([(c, medians[c]) for c in schemas.NUMERIC_FEATURES], "feature string, median double")


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import model

    rows = model.training_set(_stored_rows(spark, root))
    return model.approx_medians(rows, schemas.NUMERIC_FEATURES)


def null_rate_profile(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import model

    rows = model.training_set(_stored_rows(spark, root))
    return model.null_rate_profile(rows, schemas.NUMERIC_FEATURES)


def time_split(spark: SparkSession, root: str) -> DataFrame:
    from dugout.operators.temporal import chronological_split
    from dugout.plans import model

    rows = model.training_set(_stored_rows(spark, root))
    return chronological_split(rows, "game_date", "game_id", model.HOLDOUT_RATIO).select(
        "game_id", "game_date", "split"
    )


def train_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Validation-game probabilities of a model fitted with the first parameter set."""
    from dugout.plans import model

    data = model.prepare(_stored_rows(spark, root))
    _, scored = model.train_and_score_validation(data, model.PARAMETER_SETS[0])
    return scored.select("game_id", "p_home_win")


def _models_of(spark: SparkSession, root: str) -> str:
    """Where weekly training publishes the models of these tables, and daily runs find them."""
    from dugout.sources.tables import kept_dir

    return kept_dir(spark, "models", root)


def gated_training(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    from dugout.plans import model

    return model.gated_training(spark, _stored_rows(spark, root), model_root or _models_of(spark, root))


def _ready_model(spark: SparkSession, root: str, store: str, model_root: str | None) -> str:
    """Where the published model lies; trains and publishes one only if there is none yet."""
    from dugout.plans import model
    from dugout.sources.feature_store import read_features

    model_root = model_root or _models_of(spark, root)
    if model.published_model(spark, model_root) is None:
        model.gated_training(spark, read_features(spark, store), model_root)
    return model_root


def publish_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Score validation games, publish model, feature order and medians as one version,
    reload them and score the same games again from their stored rows."""
    from dugout.plans import model
    from dugout.sources.tables import work_dir

    rows = _stored_rows(spark, root)
    data = model.prepare(rows)
    fitted, scored = model.train_and_score_validation(data, model.PARAMETER_SETS[0])
    model_root = work_dir(spark, "models")
    model.publish_model(spark, model_root, fitted, data.feature_names, data.medians)
    validation_rows = rows.join(data.validation.select("game_id"), "game_id", "left_semi")
    after = model.score_rows(spark, model_root, validation_rows)
    return scored.select("game_id", F.col("p_home_win").alias("p_before")).join(
        after.select("game_id", F.col("p_home_win").alias("p_after")), "game_id", "inner"
    )


def align_for_scoring(
    spark: SparkSession, root: str, game_date: str | None = None, store: str | None = None, model_root: str | None = None
) -> DataFrame:
    """One date's stored feature rows as the inputs of the published model, in its order.
    Nulls are filled with the medians stored with the model, which are fitted if there are
    none yet."""
    from dugout.plans import model
    from dugout.sources.feature_store import read_features

    model_root = model_root or _models_of(spark, root)
    computed = None if store else _features_store(spark, root)
    if model.published_inputs(spark, model_root) is None and model.published_model(spark, model_root) is None:
        median_impute(spark, root, model_root, computed)
    names, medians = model.published_inputs(spark, model_root) or (schemas.MODEL_INPUTS, {})
    day = read_features(spark, store or computed, game_date or daily_dates()[1])
    return model.plain_names(model.align_for_scoring(day, names, medians).drop("game_date", schemas.LABEL))


def score_games(
    spark: SparkSession, root: str, game_date: str | None = None, store: str | None = None, model_root: str | None = None
) -> DataFrame:
    """Home-win probabilities of one date's stored games with the published model.  `store`
    (feature rows) and `model_root` name what earlier jobs left; without a store, features
    are computed, and without any published model, one is trained."""
    from dugout.plans import model
    from dugout.sources.feature_store import read_features

    store = store or _features_store(spark, root)
    model_root = _ready_model(spark, root, store, model_root)
    return model.score_rows(spark, model_root, read_features(spark, store, game_date or daily_dates()[1]))


def daily_model_review(
    spark: SparkSession, root: str, store: str | None = None, model_root: str | None = None
) -> DataFrame:
    """Day by day, how well the published model's probabilities matched the held-out games."""
    from dugout.operators.temporal import chronological_split
    from dugout.plans import model
    from dugout.sources.feature_store import read_features

    store = store or _features_store(spark, root)
    model_root = _ready_model(spark, root, store, model_root)
    rows = chronological_split(
        model.training_set(read_features(spark, store)), "game_date", "game_id", model.HOLDOUT_RATIO
    ).where("split = 'validation'")
    scored = model.score_rows(spark, model_root, rows).join(rows.select("game_id", schemas.LABEL), "game_id")
    return model.daily_review(scored)


def scoring_diagnostics(spark: SparkSession, root: str, game_date: str | None = None) -> DataFrame:
    from dugout.plans import model
    from dugout.sources.feature_store import read_features

    store = _features_store(spark, root)
    medians = model.medians_dict(
        model.exact_medians(model.training_set(read_features(spark, store)), schemas.NUMERIC_FEATURES)
    )
    batch = read_features(spark, store, game_date or daily_dates()[1]).drop(
        "season", schemas.LABEL
    )
    return model.scoring_diagnostics(batch, schemas.MODEL_INPUTS, medians)


def daily_scoring_run(
    spark: SparkSession, root: str, game_date: str | None = None, store: str | None = None, model_root: str | None = None
) -> DataFrame:
    """The daily scoring job: the day's stored features, the published model, aligned
    inputs, probabilities, the day's slate and the report rows."""
    from dugout.plans import report

    scored = score_games(spark, root, game_date, store, model_root)
    slate = report.build_slate(Inputs(spark, root).table("game_feed"))
    return report.prediction_report(scored, slate)


# ------------------------------------------------------------------ slate and report


def build_slate(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import report

    return report.build_slate(Inputs(spark, root).table("game_feed"))


def slate_first_pitch(spark: SparkSession, root: str) -> DataFrame:
    from dugout.plans import report

    return report.slate_first_pitch(build_slate(spark, root))


def slate_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write each date's slate document and read them all back."""
    from dugout.sources.slate_docs import read_slate_documents, write_slate_documents
    from dugout.sources.tables import work_dir

    path = work_dir(spark, "slates")
    write_slate_documents(build_slate(spark, root), path)
    return read_slate_documents(spark, path)


def daily_slate_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every date's slate document and return each date's report time."""
    from dugout.plans import report
    from dugout.sources.slate_docs import write_slate_documents
    from dugout.sources.tables import work_dir

    slate = build_slate(spark, root)
    write_slate_documents(slate, work_dir(spark, "slates"))
    return report.slate_first_pitch(slate)
