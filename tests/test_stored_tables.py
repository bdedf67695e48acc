"""What the ingestion jobs leave in the stored tables, on small rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from dugout import jobs, schemas
from dugout.plans import ingest, loading, snapshots
from dugout.sources.tables import read_table, upsert_table


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.table_schema(name))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_of_two_sides_with_blank_codes_the_later_one_is_stored(spark, tmp_path):
    totals = lambda hits: ("30", str(hits), "1", "2", "5")
    box = (20250801, 0, "7", None, [], [], [], [], totals(9), totals(4))
    boxes = frame(spark, "boxscores", [box]).withColumn("game_date", F.lit("2025-08-01")).withColumn("season", F.lit(2025))
    lines = ingest.flatten_team_batting(boxes)
    assert lines.count() == 2
    upsert_table(spark, str(tmp_path), "team_batting", lines, schemas.TABLE_KEYS["team_batting"])
    assert [r["hits"] for r in read_table(spark, str(tmp_path), "team_batting").collect()] == [4]


def test_a_row_that_changes_season_exists_once(spark, tmp_path):
    row = lambda date, season: ("1", date, season, "A", "B", None, None, "Park", "9", "", "", "Scheduled")
    other = ("2", "2025-05-05", 2025, "A", "B", 1, 0, "Park", "9", "", "", "Final")
    keys = schemas.TABLE_KEYS["game_logs"]
    for rows in ([row("2024-12-31", 2024), other], [row("2025-01-01", 2025)], [row("2025-01-01", 2025)]):
        upsert_table(spark, str(tmp_path), "game_logs", frame(spark, "game_logs", rows), keys)
    stored = read_table(spark, str(tmp_path), "game_logs")
    assert sorted((r["game_id"], r["season"]) for r in stored.collect()) == [("1", 2025), ("2", 2025)]


@pytest.mark.parametrize("job, table", [
    (jobs.build_game_logs, "game_logs"),
    (jobs.build_team_schedules, "schedules"),
    (jobs.harmonize_pitcher_stats, "pitcher_stats"),
    (jobs.crosswalk_pitcher_stats, "pitcher_stats"),
    (jobs.build_batting_splits, "team_batting_splits"),
    (jobs.normalize_park_factors, "park_factors"),
    (jobs.fill_pitcher_handedness, "pitcher_game_logs"),
])
def test_jobs_store_what_they_return(spark, data_dir, tmp_path, job, table):
    folder = f"{data_dir}/sf0.001"
    store = str(tmp_path)
    if table == "pitcher_game_logs":
        loading.import_tables(spark, folder, store, [table])
    rows = job(spark, folder, store)
    stored = read_table(spark, store, table)
    assert rows.count() > 0 and sorted_rows(rows.select(*stored.columns)) == sorted_rows(stored)


@pytest.mark.parametrize("job, table", [
    (jobs.flatten_pitcher_lines, "pitcher_game_logs"), (jobs.flatten_team_batting, "team_batting"),
])
def test_box_score_lines_are_stored_by_key(spark, data_dir, tmp_path, job, table):
    rows = job(spark, f"{data_dir}/sf0.001", str(tmp_path))
    stored = read_table(spark, str(tmp_path), table)
    assert stored.count() == rows.select(*schemas.TABLE_KEYS[table]).distinct().count() > 0
    assert stored.exceptAll(rows.select(*stored.columns)).count() == 0


def test_crosswalk_keeps_mapped_pitchers_once(spark):
    export = spark.createDataFrame(
        [(2025, 1, "A", 3.0), (2025, 1, "- - -", 3.5), (2025, 2, "A", 4.0), (2025, 3, "A", 5.0),
         (2025, 4, "B", 6.0), (2024, 5, None, None), (2025, None, "A", 7.0)],
        "season long, idfg long, team string, siera double",
    )
    register = frame(spark, "pitcher_register", [
        (1, "101", "L"), (1, "101", None), (1, None, "L"), (2, "102", "L"), (2, "103", "L"), (5, "101", "R"), (4, None, "R"),
    ])
    mapped, unmapped = snapshots.crosswalk_pitcher_stats(export, register)
    assert sorted_rows(mapped.select("pitcher_id", "season", "siera")) == [("101", 2024, None), ("101", 2025, 3.5)]
    assert sorted(r["siera"] for r in unmapped.collect()) == [4.0, 5.0, 6.0, 7.0]


def test_hands_stay_filled(spark, data_dir):
    lines = read_table(spark, f"{data_dir}/sf0.001", "pitcher_game_logs")
    register = read_table(spark, f"{data_dir}/sf0.001", "pitcher_register")
    once = ingest.fill_pitcher_handedness(lines, register)
    assert sorted_rows(ingest.fill_pitcher_handedness(once, register)) == sorted_rows(once)
    assert once.where("handedness is null").count() == 0


def test_aliases_with_several_codes_are_left_alone(spark):
    aliases = frame(spark, "team_aliases", [("Reds", "CIN"), ("Reds", "LIV"), ("Kites", "KIT"), (" Kites", "KIT"), (None, "X")])
    teams = spark.createDataFrame([("Reds",), ("Kites ",), ("KCR",), (" odd ",), (None,)], "team string")
    found = [r["team"] for r in ingest.conformed(teams, ["team"], aliases).collect()]
    assert sorted(found, key=str) == sorted(["Reds", "KIT", "KC", " odd ", None], key=str)


def test_rebuilt_season_is_computed_from_its_own_tables(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/sf0.001", str(tmp_path)
    first = sorted_rows(jobs.rebuild_season_features(spark, folder, 2025, store))
    tables = [*loading.GAME_TABLES, "pitcher_stats", "team_batting_splits", "park_factors", "weather", "features"]
    before = {t: sorted_rows(read_table(spark, store, t)) for t in tables}
    assert all(before.values())
    assert sorted_rows(jobs.rebuild_season_features(spark, folder, 2025, store)) == first
    assert {t: sorted_rows(read_table(spark, store, t)) for t in tables} == before
    games = read_table(spark, store, "game_logs")
    assert games.count() == len(first) and games.where("season <> 2025").count() == 0
    codes = {r["team_code"] for r in read_table(spark, folder, "team_aliases").collect()}
    known = games.where(F.col("home_team").isin(*codes)).count()
    assert known > games.count() / 2


def test_next_day_fills_in_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.refresh_features_daily_labels(spark, folder, "2025-08-01").collect()
    feed = read_table(spark, folder, "game_feed").where("batch_id <= 20250802")
    games = {r["game_id"]: r for r in ingest.build_game_logs(feed, read_table(spark, folder, "probable_feed")).collect()}
    labels = lambda g: None if g["home_score"] is None else int(g["home_score"] > g["away_score"])
    refreshed = [r for r in rows if r["second_date"] in ("2025-08-01", "2025-08-02")]
    assert {r["game_id"]: r["second_label"] for r in refreshed if r["game_id"] in games} == {
        k: labels(g) for k, g in games.items() if g["game_date"] in ("2025-08-01", "2025-08-02")
    }
    assert any(r["first_date"] == "2025-08-01" and r["first_label"] is None and r["second_label"] is not None for r in rows)
    kept = [r for r in rows if r["second_date"] == "2025-07-31"]
    assert kept and all((r["first_date"], r["first_label"]) == (r["second_date"], r["second_label"]) for r in kept)


def test_backfill_reports_what_is_stored(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.backfill_season(spark, folder, 2025).collect()
    assert rows and all(r["games_stored"] >= r["games_completed"] > 0 for r in rows if r["games_completed"])
    monkeypatch.setattr(snapshots, "build_batting_splits", lambda export: 1 / 0)
    with pytest.raises(RuntimeError, match="team_batting_splits"):
        jobs.backfill_season(spark, folder, 2025)
