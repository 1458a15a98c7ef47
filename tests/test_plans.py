"""Physical-plan checks: range joins become hash joins, no Python in the hot path, scans are pruned."""

from __future__ import annotations

import re

import pytest

from drytrace import jobs

JOINING = ["interval_filter", "interval_tag", "asof_join", "asof_interval_filter", "labelled_recorder_readings",
           "logger_run_table", "run_reading_stats", "run_overlap_pairs"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOINING)
def test_no_nested_loop_or_python(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_readings_are_broadcast_joined_not_shuffled(spark, small_dir):
    plan = plan_text(jobs.interval_filter(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_recorder_scan_reads_only_needed_columns(spark, small_dir):
    plan = jobs.interval_filter(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "recorder_readings" in line and "ReadSchema" in line]
    assert scans, plan
    for s in scans:
        schema = s.split("ReadSchema:")[1]
        assert "alarm_text" not in schema and "air_temp_c" not in schema


def test_numbering_has_no_global_window(spark, small_dir):
    plan = plan_text(jobs.gapless_index(spark, small_dir))
    assert "SinglePartition" not in plan


def test_numbering_deals_out_rows_once(spark, small_dir):
    plan = plan_text(jobs.recorder_ingest(spark, small_dir))
    assert re.search(r"hashpartitioning\(machine#\d+, _bucket#", plan)
    assert not re.search(r"hashpartitioning\([^)]*line_no#", plan)


def test_duplicate_report_shuffles_hashes_not_rows(spark, small_dir):
    plan = plan_text(jobs.duplicate_readings_report(spark, small_dir))
    assert "hashpartitioning" in plan and not re.search(r"hashpartitioning\([^)]*alarm_text#", plan)
