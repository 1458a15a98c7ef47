"""Reports across sources on small hand-made tables; those with reference SQL are compared with it elsewhere."""

from __future__ import annotations

from datetime import date, datetime

from drytrace.plans import diagnostics
from tests.frames import LOGGER_SCHEMA, RECORDER_SCHEMA, RUN_SCHEMA, tables, ts

MINUTE_ZERO = "2025-03-03 10:00:00"


def _recorder(machine, rows):
    return [(machine, "m/datarecorder/a.csv", i + 2, ts(t), datetime(2025, 4, 1), 1.0, air, 30.0, current, None, status, None)
            for i, (t, air, current, status) in enumerate(rows)]


def test_intervals_find_the_run_with_most_common_time(spark):
    runs = spark.createDataFrame([("m", "r", 2, "3.3.2025 10:00", "3.3.2025 10:30", 1, 1, None), ("m", "r", 3, "3.3.2025 10:30", "3.3.2025 12:00", 1, 1, None),
                                  ("m", "r", 4, "4.3.2025 10:00", "4.3.2025 11:00", 1, 1, None), ("m", "r", 5, "", None, 1, 1, None)], RUN_SCHEMA)
    loggers = runs.sparkSession.createDataFrame([("m", "l", 2, "3.3.2025 10:20", "3.3.2025 11:00"), ("m", "l", 3, "3.3.2025 9:00", "3.3.2025 10:00"),
                                                 ("m", "l", 4, "03.03.2025 10:01", "3.3.2025 10:29")],
                                                "machine string, source_file string, line_no long, start_time string, end_time string")
    rows = {(r.run_line_no, r.logger_line_no): tuple(r)[5:] for r in diagnostics.protocol_reconciliation(runs, loggers).collect()}
    assert rows == {(3, 2): (-10, -60, 30), (None, 3): (None, None, None), (2, 4): (1, -1, 28), (4, None): (None, None, None)}


def test_energy_counts_only_within_a_run(spark):
    runs = [("m", "r", 2, "3.3.2025 10:00", "3.3.2025 11:00", 1, 1, None), ("m", "r", 3, "3.3.2025 10:10", "3.3.2025 10:20", 1, 1, None),
            ("m", "r", 4, "5.3.2025 10:10", "5.3.2025 10:20", 1, 1, None)]
    rows = [("2025-03-03 10:00:00", 1.0, 2.0, " heat\t"), ("2025-03-03 10:01:00", 1.0, None, "RUN"), ("2025-03-03 10:02:00", 1.0, 4.0, "HEAT"),
            ("2025-03-03 10:15:00", 1.0, 9.0, "HEAT"), ("2025-03-03 10:30:00", 1.0, 6.0, "HEAT"), (None, 1.0, 5.0, "HEAT")]
    t = tables(spark, runs, _recorder("m", rows) + _recorder("m", rows[:1]), machines=[("m", "drum", None, ["n_UL", "T_drying"], None, None)])
    found = {r.run_line_no: (r.charge_ah, r.heating_s) for r in diagnostics.run_energy_profile(t).collect()}
    assert found == {2: (3.0 * 120 / 3600, 60.0), 3: (None, None), 4: (None, None)}


def test_drifting_sensors_are_flagged(spark):
    recorder = spark.createDataFrame(_recorder("m", [(f"2025-03-{d:02} 10:00:{s:02}", 20.0, 1.0, "RUN") for d in (3, 10, 17) for s in (0, 30)]), RECORDER_SCHEMA)
    logger = spark.createDataFrame([("m", "f", i + 2, i, f"{d}.3.2025 10:00:10", value, "007") for i, (d, value) in enumerate([(3, "25,0"), (10, "25,5"), (17, "27,0")])], LOGGER_SCHEMA)
    rows = sorted(diagnostics.sensor_drift_report(logger, recorder).collect(), key=lambda r: r.week)
    assert [(r.week, r.minutes, r.offset_c, r.drift_c, r.drifting) for r in rows] == [
        (date(2025, 3, 3), 1, 5.0, 0.0, False), (date(2025, 3, 10), 1, 5.5, 0.5, False), (date(2025, 3, 17), 1, 7.0, 2.0, True)]


def test_work_without_a_run_is_found(spark):
    runs = [("m", "r", 2, "3.3.2025 10:10", "3.3.2025 10:20", 1, 1, None)]
    minutes = [(0, "RUN"), (2, "COOL"), (4, " run"), (12, "RUN"), (21, "RUN"), (24, "HEAT"), (25, "IDLE"), (26, "RUN"), (27, "RUN"), (40, "RUN"), (44, "RUN")]
    rows = [(f"2025-03-03 10:{m:02}:00", 1.0, 1.0, status) for m, status in minutes]
    found = diagnostics.missing_run_candidates(tables(spark, runs, _recorder("m", rows) * 2)).collect()
    assert sorted((r.start_time.minute, r.end_time.minute, r.readings) for r in found) == [(0, 4, 3), (21, 24, 2), (40, 44, 2)]


def test_minutes_hold_all_sensors_side_by_side(spark):
    runs = [("m", "r", 2, "3.3.2025 10:00", "3.3.2025 10:01", 800, 40, None)]
    rows = [(MINUTE_ZERO, 20.0, 1.0, "RUN"), ("2025-03-03 10:00:40", 22.0, None, "RUN"), ("2025-03-03 10:01:00", float("nan"), 3.0, "RUN"), ("2025-03-03 10:01:30", 9.0, 9.0, "RUN")]
    logger = [("m", "f", 2, 1, "3.3.2025 10:00:30", "30,0", "1"), ("m", "f", 3, 2, "3.3.2025 10:00:50", "32,0", None), ("m", "g", 2, 1, "4.3.2025 10:00:50", "1,0", "2")]
    sheets = [("m", "s", 2, 800, 40, None, 1, "1,0", "2,0", "1,0", "1,5")]
    t = tables(spark, runs, _recorder("m", rows), sheets, [("m", "drum", None, ["n_UL", "T_drying"], None, None)], logger)
    samples = spark.createDataFrame([("m", "i", 2, 1, "50,0", None, 800, 40, None, None), ("m", "i", 3, 2, "52,0", None, None, None, None, None)],
                                    "machine string, source_file string, line_no long, sample_number long, IR_temp string, IR_mean string, n_UL long, "
                                    "T_dryness long, t_duration_impulse long, num_testrun long")
    found = sorted(diagnostics.synchronised_sensor_table(t.replaced(ir_samples=samples)).collect(), key=lambda r: r.minute)
    assert [(r.minute, r.readings, r.air_temp_c, r.motor_current_a, r.sensor_values, r.ir_mean, r.dryness) for r in found] == [
        (ts(MINUTE_ZERO), 2, 21.0, 1.0, {"Sensor_1": 31.0, "Sensor_2": None}, 51.0, 1.5),
        (ts("2025-03-03 10:01:00"), 1, None, 3.0, {"Sensor_1": None, "Sensor_2": None}, 51.0, 1.5)]
