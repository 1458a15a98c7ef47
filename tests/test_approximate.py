"""Approximate aggregates against exact brute-force values, using the stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from drytrace import jobs
from drytrace.plans import logger, reports
from drytrace.sources.tables import Tables


def _quantile_ok(values: list[float], q: float, v: float) -> bool:
    n = len(values)
    below = sum(x < v for x in values)
    at_or_below = sum(x <= v for x in values)
    return v in values and below <= math.ceil((q + 0.01) * n) and at_or_below >= math.floor((q - 0.01) * n)


def test_run_quantiles_within_rank_error(spark, medium_dir):
    t = Tables(spark, medium_dir)
    got = reports.approx_run_quantiles(t).collect()
    tagged = reports.tagged_readings(t, ("air_temp_c",)).where(F.col("air_temp_c").isNotNull())
    exact = {}
    for r in tagged.select("run_source_file", "run_line_no", "air_temp_c").collect():
        exact.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r["run_source_file"], r["run_line_no"])]
        assert r["n"] == len(vals)
        assert _quantile_ok(vals, 0.5, r["p50"]) and _quantile_ok(vals, 0.9, r["p90"])


def test_sensor_quantiles_within_rank_error(spark, medium_dir):
    t = Tables(spark, medium_dir)
    got = logger.approx_sensor_quantiles(t.logger_readings).collect()
    cells = logger.logger_cells(logger.logger_lines(t.logger_readings)).where(F.col("value").isNotNull())
    exact = {}
    for r in cells.select("machine", "sensor", "value").collect():
        exact.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r["machine"], r["sensor"])]
        assert r["n"] == len(vals)
        for q, c in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _quantile_ok(vals, q, r[c])


def test_daily_distinct_estimate_within_bound(spark, medium_dir):
    got = jobs.approx_daily_distinct_timestamps(spark, medium_dir)
    rec = Tables(spark, medium_dir).recorder_readings.where(F.col("Timestamp").isNotNull())
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rec.groupBy("machine", F.to_date("Timestamp")).agg(
        F.count(F.lit(1)), F.countDistinct("Timestamp")).collect()}
    rows = got.collect()
    assert len(rows) == len(exact)
    for r in rows:
        n_rows, distinct = exact[(r["machine"], r["day"])]
        assert r["rows"] == n_rows
        assert abs(r["distinct_times"] - distinct) <= max(1, 0.05 * distinct)
