"""Physical plans of the table jobs: built-in expressions only, no pairwise joins, every
window partitioned by its entity, and filters and projections pushed into the scans."""

import contextlib
import io
import re

import pytest

from dugout import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


TABLE_JOBS = [
    jobs.game_features, jobs.starter_features, jobs.offense_features, jobs.bullpen_features,
    jobs.context_features, jobs.sp_fip_30d, jobs.sp_k_minus_bb_14d, jobs.sp_rest_and_workload,
    jobs.team_batting_14d, jobs.trailing_window_sums, jobs.daily_bullpen_totals,
    jobs.bullpen_pitch_count_3d, jobs.bullpen_fip_14d, jobs.timezone_changes_7d,
    jobs.closer_unavailable, jobs.asof_join_backward_job, jobs.attach_sp_handedness,
    jobs.attach_platoon_splits, jobs.attach_travel_fatigue, jobs.build_game_logs,
    jobs.build_team_schedules, jobs.flatten_pitcher_lines, jobs.flatten_team_batting,
    jobs.build_game_weather, jobs.upsert_keep_last, jobs.build_slate,
]

# Python evaluation, pairwise joins, and exchanges that gather all rows into one task.
FORBIDDEN = [
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
    "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition",
]


@pytest.mark.parametrize("job", TABLE_JOBS, ids=[j.__name__ for j in TABLE_JOBS])
def test_plan_is_built_in_and_partitioned(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    found = [node for node in FORBIDDEN if node in text]
    assert not found, found
    for args in re.findall(r"\(\d+\) Window\nInput .*\nArguments: (.*)\n", text):
        partition_keys = args.rsplit("], [", 2)[1]
        assert partition_keys.strip(), f"unpartitioned window: {args}"


def test_window_check_sees_the_windows(spark, data_dir):
    text = plan_text(jobs.game_features(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"\(\d+\) Window\nInput .*\nArguments: (.*)\n", text)) >= 5


def _scans(text: str, table: str) -> list[str]:
    blocks = re.findall(r"\(\d+\) Scan parquet[^\n]*\n(?:.+\n)+?(?=\n)", text)
    mine = [b for b in blocks if f"/{table}.parquet" in b]
    assert mine, f"no scan of {table}"
    return mine


def test_starter_windows_read_only_starts_and_needed_columns(spark, data_dir):
    text = plan_text(jobs.sp_fip_30d(spark, f"{data_dir}/sf0.001"))
    for scan in _scans(text, "pitcher_game_logs"):
        assert "EqualTo(role,SP)" in scan, scan
        read = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        for unused in ["handedness", "is_closer", "hits_allowed", "earned_runs"]:
            assert unused not in read, read


def test_bullpen_windows_read_only_relief_rows(spark, data_dir):
    text = plan_text(jobs.bullpen_fip_14d(spark, f"{data_dir}/sf0.001"))
    for scan in _scans(text, "pitcher_game_logs"):
        assert "In(role, [CL,RP])" in scan, scan


def test_time_zone_changes_sort_the_schedule_once(spark, data_dir):
    text = plan_text(jobs.timezone_changes_7d(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"^\(\d+\) Sort", text, re.M)) == 1, text
