"""Interval, as-of and tagging semantics on a hand-worked day of runs.

Runs on one day: A 09:00-09:30, B 09:10-09:15 (inside A), C 09:30-09:40
(touching A), plus a blank line, a run ending before it starts, and two runs
with equal starts on another machine.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from drytrace.plans import alignment, reports
from tests.frames import recorder_rows, tables

RUNS = [
    ("m", "m/protocoll_series/p.csv", 2, "1.3.2025 9:00", "1.3.2025 09:30", 100, 0, None),   # A
    ("m", "m/protocoll_series/p.csv", 3, " 01.03.2025 09:10 ", "1.3.2025 9:15", 200, None, None),  # B, null setting
    ("m", "m/protocoll_series/p.csv", 4, "1.3.2025 9:30", "1.3.2025 9:40", 300, 40, None),   # C
    ("m", "m/protocoll_series/p.csv", 5, None, None, None, None, None),                      # blank line
    ("m", "m/protocoll_series/p.csv", 6, "2.3.2025 12:00", "2.3.2025 11:00", 400, 0, None),  # end before start
    ("q", "q/protocoll_series/a.csv", 2, "1.3.2025 9:00", "1.3.2025 10:00", 1, 1, None),
    ("q", "q/protocoll_series/b.csv", 2, "1.3.2025 9:00", "1.3.2025 9:20", 2, 2, None),      # same start, wins
]
TIMES = ["2025-03-01 08:59:59", "2025-03-01 09:00:00", "2025-03-01 09:12:00", "2025-03-01 09:15:00",
         "2025-03-01 09:20:00", "2025-03-01 09:30:00", "2025-03-01 09:40:00", "2025-03-01 09:40:01", None,
         "2025-03-02 11:30:00"]


@pytest.fixture(scope="module")
def t(spark):
    rec = recorder_rows("m", TIMES) + recorder_rows("m", ["2025-03-01 09:12:00"]) \
        + recorder_rows("q", ["2025-03-01 09:10:00", "2025-03-01 09:30:00"], file="q/datarecorder/a.csv")
    return tables(spark, runs=RUNS, recorder=rec)


def by_time(df, col="Timestamp"):
    return Counter((r["machine"], str(r[col])[11:19] if r[col] else None) for r in df.collect())


@pytest.mark.parametrize("bin_seconds", [60, 600, 3600, 86400])
def test_interval_filter_keeps_inclusive_bounds_and_repeats(t, bin_seconds):
    got = by_time(alignment.interval_filter(t, bin_seconds))
    assert got == Counter({("m", "09:00:00"): 1, ("m", "09:12:00"): 2, ("m", "09:15:00"): 1,
                           ("m", "09:20:00"): 1, ("m", "09:30:00"): 1, ("m", "09:40:00"): 1,
                           ("q", "09:10:00"): 1, ("q", "09:30:00"): 1})


@pytest.mark.parametrize("bin_seconds", [60, 3600])
def test_interval_tag_latest_start_wins_and_keeps_null_settings(t, bin_seconds):
    rows = alignment.interval_tag(t, bin_seconds).collect()
    tag = {(r["machine"], str(r["Timestamp"])[11:19]): (r["run_source_file"], r["run_line_no"], r["T_drying"])
           for r in rows}
    assert tag[("m", "09:00:00")][1] == 2
    assert tag[("m", "09:12:00")] == ("m/protocoll_series/p.csv", 3, None)
    assert tag[("m", "09:20:00")][1] == 2
    assert tag[("m", "09:30:00")][1] == 4
    assert tag[("q", "09:10:00")][0] == "q/protocoll_series/b.csv"
    assert tag[("q", "09:30:00")][0] == "q/protocoll_series/a.csv"
    assert len(rows) == 9


@pytest.mark.parametrize("bin_seconds", [60, 3600])
def test_asof_join_keeps_every_row(t, bin_seconds):
    rows = alignment.asof_join(t, bin_seconds).collect()
    assert len(rows) == len(TIMES) + 3
    got = {(r["machine"], str(r["Timestamp"])[11:19] if r["Timestamp"] else None): r["run_line_no"] for r in rows}
    assert got[("m", "08:59:59")] is None
    assert got[("m", "09:20:00")] == 3
    assert got[("m", "09:40:01")] == 4
    assert got[("m", None)] is None
    # The run ending before its start still hides older runs for the as-of choice.
    assert got[("m", "11:30:00")] == 4


@pytest.mark.parametrize("bin_seconds", [60, 3600])
def test_asof_interval_filter_drops_after_nested_run(t, bin_seconds):
    got = by_time(alignment.asof_interval_filter(t, bin_seconds))
    assert ("m", "09:20:00") not in got
    assert got[("m", "09:12:00")] == 2
    assert got[("m", "09:40:00")] == 1
    assert ("m", "09:40:01") not in got


def test_mismatch_lists_exactly_the_difference(t):
    rows = reports.asof_vs_interval_mismatch(t).collect()
    got = sorted((r["machine"], str(r["Timestamp"])[11:19], r["covering_runs"], r["asof_line_no"]) for r in rows)
    # q's 09:30 reading lies in run a, but its as-of run is b (equal start, greater file), which ended at 09:20.
    assert got == [("m", "09:20:00", 1, 3), ("q", "09:30:00", 1, 2)]


def test_empty_protocol_gives_no_rows(spark):
    t = tables(spark, runs=[], recorder=recorder_rows("m", ["2025-03-01 09:00:00"]))
    assert alignment.interval_filter(t).count() == 0
    assert alignment.asof_join(t).where(F.col("run_line_no").isNotNull()).count() == 0


def test_unparsable_bound_fails_the_job(spark):
    t = tables(spark, runs=[("m", "p.csv", 2, "2025-03-01 09:00", "1.3.2025 9:30", 1, 1, None)],
               recorder=recorder_rows("m", ["2025-03-01 09:10:00"]))
    with pytest.raises(Exception, match="unparsable|CANNOT_PARSE"):
        alignment.interval_filter(t).collect()


def test_long_run_over_many_bins_tags_once(spark):
    runs = [("m", "p.csv", 2, "1.3.2025 0:00", "3.3.2025 0:00", 1, 1, None),
            ("m", "p.csv", 3, "2.3.2025 10:00", "2.3.2025 10:05", 2, 2, None)]
    t = tables(spark, runs=runs, recorder=recorder_rows("m", ["2025-03-02 10:01:00", "2025-03-02 13:00:00"]))
    rows = alignment.interval_tag(t, bin_seconds=600).orderBy("Timestamp").collect()
    assert [r["run_line_no"] for r in rows] == [3, 2]


def test_time_bins_ignore_the_session_time_zone(spark):
    from drytrace.functions.parsing import time_bin

    df = spark.createDataFrame([("2025-03-30 01:59:59",), ("2025-03-30 02:30:00",), ("2025-03-30 03:10:00",)],
                               "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        bins = [r[0] for r in df.select(time_bin("t", 3600)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert bins == sorted(bins) and bins[1] - bins[0] == 1 and bins[2] - bins[1] == 1


def test_durations_ignore_the_session_time_zone(spark):
    from drytrace.functions.parsing import micros_between, minutes_between

    # 26 October 2025 03:00 summer time became 02:00 winter time in Berlin.
    df = spark.createDataFrame([("2025-10-26 01:30:00.250000", "2025-10-26 03:30:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        us, mins, back = df.select(micros_between("a", "b"), minutes_between("a", "b"), minutes_between("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (us, mins, back) == (7_199_750_000, 119, -119)
