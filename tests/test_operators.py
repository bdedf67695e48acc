"""Operators and column functions on small rows built here, odd rows included."""

import math

import pytest
from pyspark.sql import functions as F

from dugout import jobs
from dugout.functions.scalars import (
    compass_point,
    eastern_clock_text,
    iso_utc_instant,
    lenient_float,
    lenient_int,
)
from dugout.operators.reshape import games_to_team_sides, keep_last, team_sides_to_games, upsert
from dugout.operators.temporal import asof_join_backward, chronological_split, trailing_window_sums


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_trailing_window_excludes_same_day_and_counts_repeats(spark):
    df = spark.createDataFrame(
        [
            ("A", 2025, "2025-05-01", 1),
            ("A", 2025, "2025-05-01", 1),  # exact repeat counts twice
            ("A", 2025, "2025-05-10", 4),
            ("A", 2025, "2025-05-15", 8),  # day d - 14 of 05-29 is in
            ("A", 2025, "2025-05-29", 16),
            ("", 2025, "2025-05-02", 32),  # the blank team is a team of its own
            ("", 2025, "2025-05-03", 64),
            ("A", 2024, "2024-05-20", 128),  # another season never counts
        ],
        "team string, season bigint, game_date string, k bigint",
    )
    out = trailing_window_sums(df, ["team", "season"], "game_date", {"s": F.sum("k")}, 14)
    assert rows(out, "team", "game_date", "s") == [
        ("", "2025-05-02", None),
        ("", "2025-05-03", 32),
        ("A", "2024-05-20", None),
        ("A", "2025-05-01", None),
        ("A", "2025-05-01", None),
        ("A", "2025-05-10", 2),
        ("A", "2025-05-15", 6),
        ("A", "2025-05-29", 8),
    ]


def test_asof_join_takes_latest_on_or_before_with_tie_order(spark):
    right = spark.createDataFrame(
        [
            ("A", 2025, "2025-05-01", "g1", 1.0),
            ("A", 2025, "2025-05-03", "g2", None),  # a null inside the state stays null
            ("A", 2025, "2025-05-05", "g3", 3.0),
            ("A", 2025, "2025-05-05", "g4", 4.0),  # same day: the greater game id wins
        ],
        "team string, season bigint, game_date string, game_id string, v double",
    )
    left = spark.createDataFrame(
        [
            ("x1", "A", 2025, "2025-04-30"),
            ("x2", "A", 2025, "2025-05-01"),
            ("x3", "A", 2025, "2025-05-04"),
            ("x4", "A", 2025, "2025-05-09"),
            ("x5", "B", 2025, "2025-05-09"),
            ("x6", "A", 2026, "2026-05-09"),
        ],
        "id string, team string, season bigint, game_date string",
    )
    out = asof_join_backward(left, right, ["team", "season"], "game_date", ["game_id"], ["v"])
    got = {r["id"]: r["v"] for r in out.collect()}
    assert got == {"x1": None, "x2": 1.0, "x3": None, "x4": 4.0, "x5": None, "x6": None}
    assert out.count() == left.count()


def test_keep_last_and_upsert(spark):
    feed = spark.createDataFrame(
        [
            (1, "a", 20250801, 2),
            (1, "b", 20250801, 5),
            (1, "b", 20250801, 5),  # exact repeat
            (1, None, 20250731, 9),
            (2, "c", 20250731, 1),
        ],
        "game_id bigint, status string, batch_id bigint, pos bigint",
    )
    kept = keep_last(feed, ["game_id"], ["batch_id", "pos"])
    assert rows(kept, "game_id", "status") == [(1, "b"), (2, "c")]
    assert rows(keep_last(kept, ["game_id"], ["batch_id", "pos"]), "game_id", "status") == [
        (1, "b"), (2, "c")
    ]
    early = keep_last(feed.where("batch_id = 20250731"), ["game_id"], ["batch_id", "pos"])
    merged = upsert(early, feed.where("batch_id = 20250801"), ["game_id"])
    assert rows(merged, "game_id", "status", "pos") == rows(kept, "game_id", "status", "pos")
    newer = spark.createDataFrame([(2, None, 20250802, 1)], feed.schema)
    replaced = upsert(kept, newer, ["game_id"])
    assert rows(replaced, "game_id", "status") == [(1, "b"), (2, None)]


def test_sides_round_trip(spark):
    games = spark.createDataFrame(
        [("1", "2025-05-01", 2025, "NYY", "BOS"), ("2", "2025-05-01", 2025, "NYY ", "")],
        "game_id string, game_date string, season bigint, home_team string, away_team string",
    )
    sides = games_to_team_sides(games)
    assert sides.count() == 4
    back = team_sides_to_games(sides.withColumn("n", F.length("team")), "game_id", ["team", "n"])
    assert rows(back, "game_id", "home_team", "away_team", "away_n") == [
        ("1", "NYY", "BOS", 3), ("2", "NYY ", "", 0)
    ]


def test_chronological_split_cuts_inside_a_date(spark):
    data = [(f"{i:02d}", "2025-05-01" if i < 6 else "2025-05-02") for i in range(11)]
    df = spark.createDataFrame(data, "game_id string, game_date string")
    out = chronological_split(df, "game_date", "game_id", 0.2)
    got = dict(rows(out, "game_id", "split"))
    assert sum(1 for v in got.values() if v == "train") == 8
    assert [k for k, v in sorted(got.items()) if v == "validation"] == ["08", "09", "10"]


def test_lenient_numbers(spark):
    df = spark.createDataFrame(
        [(" 5 ",), ("5.0",), ("-",), ("",), (None,), ("+3",), ("-2",), ("x1",)], "t string"
    )
    got = [(r["i"], r["f"]) for r in df.select(lenient_int(F.col("t")).alias("i"),
                                                lenient_float(F.col("t")).alias("f")).collect()]
    assert got == [(5, 5.0), (0, 5.0), (0, 0.0), (0, 0.0), (0, 0.0), (3, 3.0), (-2, -2.0), (0, 0.0)]


def test_compass_and_clock(spark):
    df = spark.createDataFrame(
        [(11.25, "2025-08-01T23:05:00Z"), (33.75, "2025-08-01T04:10:00+00:00"),
         (float("nan"), ""), (348.75, "2025-08-01T16:00:00Z"), (None, "not a time")],
        "wdir double, t string",
    )
    out = df.select(
        compass_point(F.col("wdir")).alias("d"),
        eastern_clock_text(iso_utc_instant(F.col("t"))).alias("c"),
    ).collect()
    assert [(r["d"], r["c"]) for r in out] == [
        ("N", "7:05 PM ET"), ("NE", "12:10 AM ET"), ("N", None), ("N", "12:00 PM ET"), ("N", None)
    ]


def test_team_values_of_every_source_are_conformed(spark, tmp_path):
    root = str(tmp_path)
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    write("batting_export", [("KCR",), ("KCR",), ("- - -",), (None,)], "team string")
    write("pitching_export", [("TBR",), ("SEA",)], "team string")
    feed = spark.createDataFrame([("Kansas City Royals", "Nowhere")], "home_name string, away_name string")
    feed.write.parquet(f"{root}/game_feed.parquet")
    spark.createDataFrame([("WSN",)], "team string").write.parquet(f"{root}/schedules.parquet")
    found = sorted(tuple(r) for r in jobs.normalize_team_codes(spark, root).collect())
    assert found == [
        ("batting_export", "- - -", "- - -"),
        ("batting_export", "KCR", "KC"),
        ("game_feed", "Kansas City Royals", "KC"),
        ("game_feed", "Nowhere", "Nowhere"),
        ("pitching_export", "SEA", "SEA"),
        ("pitching_export", "TBR", "TB"),
        ("schedules", "WSN", "WSH"),
    ]
