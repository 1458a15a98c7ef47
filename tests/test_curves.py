"""Reports that compare curves, on small hand-made tables; those with reference SQL are compared with it elsewhere."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from drytrace import jobs
from drytrace.plans import curves
from tests.frames import LOGGER_SCHEMA, RECORDER_SCHEMA, tables

START = datetime(2025, 3, 3, 23, 0)


def _recorder(points):
    return [("m", "m/datarecorder/a.csv", i + 2, time, START, 1.0, air, 30.0, 5.0, None, "RUN", None) for i, (time, air) in enumerate(points)]


def test_a_clock_that_is_late_is_noticed_across_midnight(spark):
    draw = np.random.default_rng(2)
    air = draw.uniform(20, 60, 90)
    recorder = spark.createDataFrame(_recorder([(START + timedelta(minutes=i), float(a)) for i, a in enumerate(air)]), RECORDER_SCHEMA)
    lines = [(START + timedelta(minutes=i, seconds=9), air[i + 7]) for i in range(70)]
    logger = spark.createDataFrame([("m", "f", i + 2, i, time.strftime("%d.%m.%Y %H:%M:%S"), f"{value + 3:.4f}".replace(".", ","), "1") for i, (time, value) in enumerate(lines)], LOGGER_SCHEMA)
    rows = sorted(curves.clock_offset_report(logger, recorder).collect(), key=lambda r: r.day)
    assert [(r.day, r.shift_min, r.pairs) for r in rows] == [(date(2025, 3, 3), 7, 60), (date(2025, 3, 4), 7, 10)]
    assert all(r.fit == pytest.approx(1, abs=1e-6) and r.fit_unshifted < 0.9 for r in rows)
    assert curves.clock_offset_report(logger, recorder.withColumn("air_temp_c", recorder.air_temp_c * 0 + 20)).count() == 0


def test_equally_good_shifts():
    assert curves.best_shift(np.array([0.5, 0.9, 0.1, 0.9 - 1e-10, 0.2])) == -1
    assert curves.best_shift(np.array([0.9, np.nan, 0.9, np.nan, 0.9])) == 0
    assert curves.best_shift(np.full(5, np.nan)) is None


def test_a_failed_trial_stands_out(spark):
    clock = lambda h, m: datetime(2025, 3, 3, h, m)
    runs = [("m", "r", line, f"3.3.2025 {h}:00", f"3.3.2025 {h}:02", 800, temperature, None) for line, h, temperature in ((2, 10, 40), (3, 11, 40), (4, 12, 40), (5, 13, 60), (6, 14, None))]
    air = {10: (20.0, 30.0, 40.0), 11: (20.0, 30.0, None), 12: (26.0, float("nan"), 49.0), 13: (1.0, 1.0, 1.0), 14: (1.0, 1.0, 1.0)}
    t = tables(spark, runs, _recorder([(clock(h, m), v) for h, values in air.items() for m, v in enumerate(values)]), machines=[("m", "drum", None, ["n_UL", "T_drying"], None, None)] * 2)
    found = {r.run_line_no: (r.repeats, r.minutes, r.deviation) for r in curves.run_repeatability_report(t).where("channel = 'air_temp_c'").collect()}
    assert found == {2: (2, 3, pytest.approx(math.sqrt((9 + 0 + 81) / 3))), 3: (2, 2, pytest.approx(math.sqrt(9 / 2))), 4: (2, 2, pytest.approx(math.sqrt((36 + 81) / 2)))}


def test_correlations_equal_those_of_the_minute_table(spark, small_dir):
    rows = [r.asDict(True) for r in jobs.synchronised_sensor_table(spark, small_dir).collect()]
    signals = [(r["machine"], {**r["sensor_values"], **{c: r[c] for c in ("drum_speed_rpm", "air_temp_c", "humidity_pct", "motor_current_a", "ir_mean", "dryness")}}) for r in rows]
    both = {}
    for machine, values in signals:
        for a, b in combinations(sorted(k for k, v in values.items() if v is not None), 2):
            both.setdefault((machine, a, b), []).append((values[a], values[b]))
    found = {(r.machine, r.signal_a, r.signal_b): r for r in jobs.sensor_correlation_matrix(spark, small_dir).collect()}
    assert found.keys() == both.keys() and found
    for key, pairs in both.items():
        x = np.array(pairs)
        assert found[key].minutes == len(pairs)
        expected = np.corrcoef(x.T)[0, 1] if (np.ptp(x, axis=0) >= 1e-6).all() else None
        assert found[key].correlation == (None if expected is None else pytest.approx(expected, abs=1e-7))


def test_a_signal_that_never_changes_has_no_correlation(spark):
    clock = lambda minute: datetime(2025, 3, 3, 10, minute)
    recorder = [("m", "m/datarecorder/a.csv", i, clock(i), START, float(i), 20.0, 30.0 - i, None, None, "RUN", None) for i in range(5)]
    t = tables(spark, [("m", "r", 2, "3.3.2025 10:00", "3.3.2025 11:00", 800, 40, None)], recorder, machines=[("m", "drum", None, ["n_UL", "T_drying"], None, None)])
    samples = spark.createDataFrame([], "machine string, source_file string, line_no bigint, sample_number bigint, IR_temp string, IR_mean string, "
                                        "n_UL bigint, T_dryness bigint, t_duration_impulse bigint, num_testrun bigint")
    found = {(r.signal_a, r.signal_b): (r.minutes, r.correlation) for r in curves.sensor_correlation_matrix(t.replaced(ir_samples=samples)).collect()}
    assert found == {("air_temp_c", "drum_speed_rpm"): (5, None), ("air_temp_c", "humidity_pct"): (5, None), ("drum_speed_rpm", "humidity_pct"): (5, pytest.approx(-1.0))}
