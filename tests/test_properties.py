"""Randomised checks of the join and numbering operators against brute-force Python versions."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from drytrace.operators import ordinal
from drytrace.operators.intervals import asof_end_filter, asof_run, containing_run
from pyspark.sql import functions as F

BASE = datetime(2025, 3, 1)
RUN_SCHEMA = "machine string, run_source_file string, run_line_no long, start_time timestamp_ntz, end_time timestamp_ntz"
READ_SCHEMA = "machine string, k long, Timestamp timestamp_ntz"

minutes = st.integers(min_value=0, max_value=600)
run = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["f1", "f2"]), st.integers(2, 6),
                st.one_of(st.none(), minutes), st.one_of(st.none(), minutes))
reading = st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 36000)))


def _t(m, unit="m"):
    if m is None:
        return None
    return BASE + (timedelta(minutes=m) if unit == "m" else timedelta(seconds=m))


def _frames(spark, runs, readings):
    uniq = {}
    for m, f, ln, s, e in runs:
        uniq[(f, ln, m)] = (m, f, ln, _t(s), _t(e))
    rdf = spark.createDataFrame(list(uniq.values()), RUN_SCHEMA)
    pts = [(m, i, _t(s, "s")) for i, (m, s) in enumerate(readings)]
    return list(uniq.values()), rdf, pts, spark.createDataFrame(pts, READ_SCHEMA)


def _containing(runs, m, t):
    hits = [r for r in runs if r[0] == m and t is not None and r[3] is not None and r[4] is not None and r[3] <= t <= r[4]]
    return max(hits, key=lambda r: (r[3], r[1], r[2])) if hits else None


def _asof(runs, m, t):
    hits = [r for r in runs if r[0] == m and t is not None and r[3] is not None and r[3] <= t]
    return max(hits, key=lambda r: (r[3], r[1], r[2])) if hits else None


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(run, max_size=8), st.lists(reading, max_size=25), st.sampled_from([60, 900, 3600, 86400]))
def test_interval_and_asof_match_brute_force(spark, runs, readings, bin_seconds):
    runs_py, rdf, pts, pdf = _frames(spark, runs, readings)
    tag = {r["k"]: (r["_run"]["run_source_file"], r["_run"]["run_line_no"])
           for r in containing_run(pdf, rdf, bin_seconds=bin_seconds).collect()}
    want = {}
    for m, k, t in pts:
        hit = _containing(runs_py, m, t)
        if hit:
            want[k] = (hit[1], hit[2])
    assert tag == want

    asof = {r["k"]: (r["_run"]["run_source_file"], r["_run"]["run_line_no"]) if r["_run"] else None
            for r in asof_run(pdf, rdf, bin_seconds=bin_seconds).collect()}
    want_asof = {k: ((h[1], h[2]) if (h := _asof(runs_py, m, t)) else None) for m, k, t in pts}
    assert asof == want_asof

    kept = sorted(r["k"] for r in asof_end_filter(pdf, rdf, bin_seconds=bin_seconds).collect())
    want_kept = sorted(k for m, k, t in pts if (h := _asof(runs_py, m, t)) and h[4] is not None and t <= h[4])
    assert kept == want_kept
    # The as-of test never keeps a reading outside every run.
    assert set(want_kept) <= set(want)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 20000)),
                          st.integers(1, 3)), max_size=40))
def test_numbering_is_gap_free_and_ordered(spark, rows):
    data = [(m, _t(s, "s"), ln) for m, s, ln in rows]
    df = spark.createDataFrame(data, "machine string, Timestamp timestamp_ntz, line_no long")
    bucket = F.coalesce(F.floor(F.unix_micros(F.col("Timestamp").cast("timestamp")) / 3.6e9), F.lit(2**62))
    out = ordinal.number_rows(df, ["machine"], [F.col("Timestamp").asc_nulls_last(), "line_no"], bucket).collect()
    for m in ("a", "b"):
        got = sorted(((r["x"], r["Timestamp"], r["line_no"]) for r in out if r["machine"] == m), key=lambda r: r[0])
        assert [g[0] for g in got] == list(range(len(got)))
        keys = [(g[1] is None, g[1] or BASE, g[2]) for g in got]
        assert keys == sorted(keys)
    assert Counter((r["machine"], r["Timestamp"], r["line_no"]) for r in out) == Counter(data)


def test_numbering_expands_many_copies_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ordinal, "EXPAND_CHUNK", 3)
    data = [("a", _t(5, "s"), 1)] * 10 + [("a", _t(1, "s"), 2)] + [("a", None, 3)] * 4
    df = spark.createDataFrame(data, "machine string, Timestamp timestamp_ntz, line_no long")
    out = ordinal.number_rows(df, ["machine"], [F.col("Timestamp").asc_nulls_last(), "line_no"],
                              F.coalesce(F.floor(F.unix_micros(F.col("Timestamp").cast("timestamp")) / 3.6e9),
                                         F.lit(2**62))).collect()
    xs = sorted((r["x"], r["line_no"]) for r in out)
    assert [x for x, _ in xs] == list(range(15))
    assert [ln for _, ln in xs] == [2] + [1] * 10 + [3] * 4


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(run, max_size=8), st.lists(reading, max_size=25))
def test_shuffle_join_path_matches_brute_force(spark, runs, readings):
    """With broadcasts ruled out the same operators run as sort-merge joins on (machine, bin)."""
    runs_py, rdf, pts, pdf = _frames(spark, runs, readings)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = containing_run(pdf, rdf, bin_seconds=900, max_broadcast_rows=-1)
        plan = tagged._jdf.queryExecution().executedPlan().toString()
        tag = {r["k"]: r["_run"]["run_line_no"] for r in tagged.collect()}
        asof = {r["k"]: (r["_run"]["run_line_no"] if r["_run"] else None)
                for r in asof_run(pdf, rdf, bin_seconds=900, max_broadcast_rows=-1).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan
    assert tag == {k: h[2] for m, k, t in pts if (h := _containing(runs_py, m, t))}
    assert asof == {k: ((h[2]) if (h := _asof(runs_py, m, t)) else None) for m, k, t in pts}
