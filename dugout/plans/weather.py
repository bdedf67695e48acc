"""Venue coordinates, daily observations and per-game weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout import schemas
from dugout.functions.scalars import compass_point, iso_utc_instant, missing_to_null
from dugout.plans.ingest import counted, latest_landing, season_of


def flatten_venue_coordinates(venue_feed: DataFrame) -> DataFrame:
    """One (lat, lon) per venue id from the first venue entry's default coordinates.
    Malformed payloads give no row; disagreeing repeats keep one pair."""
    coords = F.try_element_at(F.col("venues"), F.lit(1))["location"]["defaultCoordinates"]
    rows = venue_feed.select(
        "venue_id",
        coords["latitude"].alias("lat"),
        coords["longitude"].alias("lon"),
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return rows.groupBy("venue_id").agg(F.max(F.struct("lat", "lon")).alias("c")).select(
        "venue_id", "c.lat", "c.lon"
    )


def weather_readings(observations: DataFrame) -> tuple[F.Column, F.Column, F.Column]:
    """(temp_f, wind_mph, wind_dir) of an observation row.  Null and NaN are missing;
    Celsius is tavg, else tmax, else 0; missing wind is 0 mph from the north."""
    celsius = F.coalesce(
        missing_to_null(observations["tavg"]), missing_to_null(observations["tmax"]), F.lit(0.0)
    )
    temp_f = F.bround(celsius * 9 / 5 + 32, 1)
    wind = F.bround(F.coalesce(missing_to_null(observations["wspd"]), F.lit(0.0)) * 0.621371, 1)
    return temp_f, wind, compass_point(observations["wdir"])


def normalize_weather(observations: DataFrame) -> DataFrame:
    temp_f, wind, direction = weather_readings(observations)
    return observations.select(
        "lat", "lon", "obs_date",
        temp_f.alias("temp_f"), wind.alias("wind_mph"), direction.alias("wind_dir"),
    )


def build_game_weather(
    games: DataFrame, venue_feed: DataFrame, observations: DataFrame
) -> DataFrame:
    """Per game: roofed venues read (0, 0, 'None'); other venues need coordinates (games
    without are dropped); coordinates without a same-day observation read (0, 0, 'None');
    otherwise the normalized observation."""
    coords = flatten_venue_coordinates(venue_feed)
    readings = normalize_weather(observations).groupBy("lat", "lon", "obs_date").agg(
        F.max(F.struct("temp_f", "wind_mph", "wind_dir")).alias("w")
    )
    roofed = F.col("venue_id").isin(*schemas.ROOFED_VENUE_IDS)
    located = (
        games.select("game_id", "game_date", "venue_id")
        .join(coords, "venue_id", "left")
        .where(roofed | F.col("lat").isNotNull())
        .withColumn("obs_date", F.to_date("game_date"))
    )
    joined = located.join(readings, ["lat", "lon", "obs_date"], "left")
    indoor = roofed | F.col("w").isNull()
    return joined.select(
        "game_id",
        season_of(F.col("game_date")).alias("season"),
        F.when(indoor, F.lit(0.0)).otherwise(F.col("w.temp_f")).alias("temp_f"),
        F.when(indoor, F.lit(0.0)).otherwise(F.col("w.wind_mph")).alias("wind_mph"),
        F.when(indoor, F.lit("None")).otherwise(F.col("w.wind_dir")).alias("wind_dir"),
    )


def first_pitch_weather(
    game_feed: DataFrame, venue_feed: DataFrame, hourly: DataFrame, orientation: DataFrame
) -> DataFrame:
    """Each counted landed game's weather in the hour it starts, with the wind as seen from
    home plate.  Roofed venues, games without a valid start and hours without a reading read
    (0, 0, 'None'); games at venues without coordinates are dropped."""
    start = F.unix_seconds(iso_utc_instant(F.col("game_datetime")))
    games = latest_landing(game_feed).where(counted()).select(
        F.col("game_id").cast("string").alias("game_id"),
        F.col("venue_id").cast("string").alias("venue_id"),
        F.date_from_unix_date(F.floor(start / 86400).cast("int")).alias("obs_date"),
        F.floor(F.pmod(start, F.lit(86400)) / 3600).alias("obs_hour"),
    )
    roofed = F.col("venue_id").isin(*schemas.ROOFED_VENUE_IDS)
    bearings = orientation.groupBy("venue_id").agg(F.max(missing_to_null(F.col("bearing"))).alias("bearing"))
    readings = hourly.groupBy("lat", "lon", "obs_date", "obs_hour").agg(F.max(F.struct("temp", "wspd", "wdir")).alias("w"))
    rows = games.join(flatten_venue_coordinates(venue_feed), "venue_id", "left").where(roofed | F.col("lat").isNotNull())
    rows = rows.join(readings, ["lat", "lon", "obs_date", "obs_hour"], "left").join(bearings, "venue_id", "left")

    celsius = F.coalesce(missing_to_null(F.col("w.temp")), F.lit(0.0))
    wind = F.bround(F.coalesce(missing_to_null(F.col("w.wspd")), F.lit(0.0)) * 0.621371, 1)
    angle = F.pmod(missing_to_null(F.col("w.wdir")) - F.col("bearing"), F.lit(360.0))
    direction = (
        F.when(angle.isNull() | (wind == 0), "None")
        .when((angle < 45) | (angle >= 315), "In")
        .when(angle < 135, "Cross R-L")
        .when(angle < 225, "Out")
        .otherwise("Cross L-R")
    )
    indoor = roofed | F.col("w").isNull()
    return rows.select(
        "game_id",
        F.when(indoor, F.lit(0.0)).otherwise(F.bround(celsius * 9 / 5 + 32, 1)).alias("temp_f"),
        F.when(indoor, F.lit(0.0)).otherwise(wind).alias("wind_mph"),
        F.when(indoor, F.lit("None")).otherwise(direction).alias("wind_dir"),
    )
