"""Fixed table schemas, keys, feature lists and default parameters.

Every stored table is read with the schema declared here, never inferred, so a
missing file or a drifted writer cannot silently change a column type.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import types as T

# Game types that count: regular season and the four postseason rounds.
COUNTED_GAME_TYPES = ["R", "F", "D", "L", "W"]

# Statuses under which a counted game is stored: final or still upcoming.
STORED_GAME_STATUSES = ["Final", "Scheduled", "Pre-Game", "Preview", "Warmup"]

# Venue ids of roofed parks; their games get fixed indoor weather.
ROOFED_VENUE_IDS = ["12", "14", "15", "32", "680", "2392", "4169", "5325"]

# The 16-point compass, clockwise from north in 22.5 degree steps.
COMPASS_POINTS = [
    "N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
    "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW",
]

# Relief roles; CL marks the closer in some feeds.
RELIEF_ROLES = ["RP", "CL"]

# Window lengths in days and formula constants of the feature jobs.
SP_FIP_DAYS = 30
SP_K_BB_DAYS = 14
TEAM_BATTING_DAYS = 14
BULLPEN_PITCH_DAYS = 3
BULLPEN_FIP_DAYS = 14
TRAVEL_DAYS = 7
FIP_CONSTANT = 3.15
DEFAULT_REST_DAYS = 5
DEFAULT_PITCH_COUNT = 90

# Defaults for games without a weather row, and for indoor or unobserved games.
DEFAULT_TEMP_F = 72.0
DEFAULT_WIND_MPH = 0.0
DEFAULT_WIND_DIR = "None"


def _schema(ddl: str) -> str:
    return ddl


GAME_LOGS = _schema(
    "game_id STRING, game_date STRING, season BIGINT, home_team STRING, away_team STRING, "
    "home_score BIGINT, away_score BIGINT, venue_name STRING, venue_id STRING, "
    "home_sp_id STRING, away_sp_id STRING, status STRING"
)
PITCHER_GAME_LOGS = _schema(
    "pitcher_id STRING, game_id STRING, game_date STRING, season BIGINT, team STRING, "
    "role STRING, handedness STRING, is_closer BOOLEAN, innings_pitched DOUBLE, "
    "strikeouts BIGINT, walks BIGINT, earned_runs BIGINT, hits_allowed BIGINT, "
    "home_runs_allowed BIGINT, pitches BIGINT, batters_faced BIGINT"
)
TEAM_BATTING = _schema(
    "team STRING, game_id STRING, game_date STRING, season BIGINT, "
    "plate_appearances BIGINT, at_bats BIGINT, hits BIGINT, doubles BIGINT, triples BIGINT, "
    "home_runs BIGINT, strikeouts BIGINT, walks BIGINT"
)
SCHEDULES = _schema(
    "team STRING, game_date STRING, venue_name STRING, venue_tz STRING, season BIGINT"
)
PITCHER_STATS = _schema(
    "pitcher_id STRING, season BIGINT, siera DOUBLE, fip DOUBLE, xfip DOUBLE, "
    "k_pct DOUBLE, bb_pct DOUBLE"
)
TEAM_BATTING_SPLITS = _schema(
    "team STRING, season BIGINT, vs_hand STRING, wrc_plus DOUBLE, woba DOUBLE"
)
PARK_FACTORS = _schema(
    "venue_name STRING, park_factor_runs DOUBLE, park_factor_hr DOUBLE"
)
WEATHER = _schema(
    "game_id STRING, season BIGINT, temp_f DOUBLE, wind_mph DOUBLE, wind_dir STRING"
)

# Landed payloads: each landing carries its day (batch_id, yyyymmdd) and its order (pos).
GAME_FEED = _schema(
    "game_id BIGINT, game_date STRING, game_datetime STRING, game_type STRING, status STRING, "
    "home_name STRING, away_name STRING, home_score BIGINT, away_score BIGINT, "
    "venue_name STRING, venue_id BIGINT, home_probable_pitcher STRING, "
    "away_probable_pitcher STRING, batch_id BIGINT, pos BIGINT"
)
_PROBABLE = "STRUCT<probablePitcher: STRUCT<id: BIGINT, fullName: STRING>>"
PROBABLE_FEED = _schema(
    "batch_id BIGINT, pos BIGINT, dates ARRAY<STRUCT<date: STRING, games: ARRAY<STRUCT<"
    f"gamePk: BIGINT, teams: STRUCT<home: {_PROBABLE}, away: {_PROBABLE}>>>>>"
)
_PITCHER_ENTRY = (
    "ARRAY<STRUCT<personId: BIGINT, ip: STRING, h: STRING, er: STRING, bb: STRING, "
    "k: STRING, hr: STRING, p: STRING>>"
)
_BATTER_ENTRY = "ARRAY<STRUCT<personId: BIGINT, doubles: STRING, triples: STRING>>"
_TOTALS = "STRUCT<ab: STRING, h: STRING, hr: STRING, bb: STRING, k: STRING>"
BOXSCORES = _schema(
    "batch_id BIGINT, pos BIGINT, game_id STRING, "
    "teamInfo STRUCT<home: STRUCT<abbreviation: STRING>, away: STRUCT<abbreviation: STRING>>, "
    f"homePitchers {_PITCHER_ENTRY}, awayPitchers {_PITCHER_ENTRY}, "
    f"homeBatters {_BATTER_ENTRY}, awayBatters {_BATTER_ENTRY}, "
    f"homeBattingTotals {_TOTALS}, awayBattingTotals {_TOTALS}"
)
VENUE_FEED = _schema(
    "venue_id STRING, venues ARRAY<STRUCT<id: BIGINT, name: STRING, location: STRUCT<"
    "city: STRING, defaultCoordinates: STRUCT<latitude: DOUBLE, longitude: DOUBLE>>>>"
)
OBSERVATIONS = _schema(
    "lat DOUBLE, lon DOUBLE, obs_date DATE, tavg DOUBLE, tmax DOUBLE, wspd DOUBLE, wdir DOUBLE"
)
HOURLY_OBSERVATIONS = _schema(
    "lat DOUBLE, lon DOUBLE, obs_date DATE, obs_hour BIGINT, temp DOUBLE, wspd DOUBLE, wdir DOUBLE"
)
PARK_ORIENTATION = _schema("venue_id STRING, bearing DOUBLE")
TEAM_ALIASES = _schema("alias STRING, team_code STRING")
PITCHER_REGISTER = _schema("idfg BIGINT, pitcher_id STRING, throws STRING")

# Stored tables and landed feeds with their declared schemas, as DDL.
TABLE_DDL: dict[str, str] = {
    "game_logs": GAME_LOGS,
    "pitcher_game_logs": PITCHER_GAME_LOGS,
    "team_batting": TEAM_BATTING,
    "schedules": SCHEDULES,
    "pitcher_stats": PITCHER_STATS,
    "team_batting_splits": TEAM_BATTING_SPLITS,
    "park_factors": PARK_FACTORS,
    "weather": WEATHER,
    "game_feed": GAME_FEED,
    "probable_feed": PROBABLE_FEED,
    "boxscores": BOXSCORES,
    "venue_feed": VENUE_FEED,
    "observations": OBSERVATIONS,
    "hourly_observations": HOURLY_OBSERVATIONS,
    "park_orientation": PARK_ORIENTATION,
    "team_aliases": TEAM_ALIASES,
    "pitcher_register": PITCHER_REGISTER,
}



@lru_cache(maxsize=None)
def table_schema(name: str) -> T.StructType:
    """The declared schema of a table (parsed by the active Spark session)."""
    return T.StructType.fromDDL(TABLE_DDL[name])


# Upsert keys of the stored tables.
TABLE_KEYS: dict[str, list[str]] = {
    "game_logs": ["game_id"],
    "schedules": ["team", "game_date"],
    "pitcher_game_logs": ["pitcher_id", "game_id"],
    "team_batting": ["team", "game_id"],
    "weather": ["game_id"],
    "features": ["game_id"],
}

# Feature columns of one game row, in stored order.
STARTER_COLUMNS = [
    "sp_sierra_std", "sp_fip_30d", "sp_k_minus_bb_14d", "sp_handedness",
    "sp_rest_days", "sp_last_pitch_count",
]
OFFENSE_COLUMNS = [
    "team_wrc_plus_14d_split", "team_woba_std_split", "team_k_pct_14d", "team_iso_14d",
]
BULLPEN_COLUMNS = ["bullpen_pitch_count_3d", "bullpen_xfip_14d", "closer_unavailable"]
CONTEXT_COLUMNS = [
    "park_factor_runs", "park_factor_hr", "weather_temp_f", "weather_wind_mph",
    "weather_wind_dir", "home_travel_fatigue", "away_travel_fatigue",
]


def sided(columns: list[str]) -> list[str]:
    """Home copies of the columns, then away copies."""
    return [f"home_{c}" for c in columns] + [f"away_{c}" for c in columns]


FEATURE_COLUMNS = (
    sided(STARTER_COLUMNS) + sided(OFFENSE_COLUMNS) + sided(BULLPEN_COLUMNS) + CONTEXT_COLUMNS
)
GAME_FEATURE_COLUMNS = ["game_id", "game_date"] + FEATURE_COLUMNS + ["target_home_win"]
LABEL = "target_home_win"

# Categorical features and their fixed one-hot vocabularies.
CATEGORICAL_VOCABULARY: dict[str, list[str]] = {
    "home_sp_handedness": ["L", "R"],
    "away_sp_handedness": ["L", "R"],
    "weather_wind_dir": ["In", "Out", "Cross L-R", "Cross R-L", "None"],
}
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in CATEGORICAL_VOCABULARY]
INDICATOR_FEATURES = [
    f"{column}_{value}"
    for column, values in CATEGORICAL_VOCABULARY.items()
    for value in values
]
MODEL_INPUTS = NUMERIC_FEATURES + INDICATOR_FEATURES

_FEATURE_TYPES = {
    "sp_sierra_std": "DOUBLE", "sp_fip_30d": "DOUBLE", "sp_k_minus_bb_14d": "DOUBLE",
    "sp_handedness": "STRING", "sp_rest_days": "BIGINT", "sp_last_pitch_count": "BIGINT",
    "team_wrc_plus_14d_split": "DOUBLE", "team_woba_std_split": "DOUBLE",
    "team_k_pct_14d": "DOUBLE", "team_iso_14d": "DOUBLE",
    "bullpen_pitch_count_3d": "BIGINT", "bullpen_xfip_14d": "DOUBLE", "closer_unavailable": "INT",
    "park_factor_runs": "DOUBLE", "park_factor_hr": "DOUBLE", "weather_temp_f": "DOUBLE",
    "weather_wind_mph": "DOUBLE", "weather_wind_dir": "STRING", "travel_fatigue": "INT",
}


def _feature_type(column: str) -> str:
    for prefix in ("home_", "away_"):
        if column.startswith(prefix) and column[len(prefix):] in _FEATURE_TYPES:
            return _FEATURE_TYPES[column[len(prefix):]]
    return _FEATURE_TYPES[column]


# The feature store: game feature rows plus their season partition column.
TABLE_DDL["features"] = ", ".join(
    ["game_id STRING", "game_date STRING"]
    + [f"{c} {_feature_type(c)}" for c in FEATURE_COLUMNS]
    + ["target_home_win INT", "season BIGINT"]
)
