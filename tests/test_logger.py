"""Logger lines: serial fill per file, sensor names, pivots with duplicate policies, charts."""

from __future__ import annotations

from datetime import datetime

import pytest

from drytrace.plans import logger
from drytrace.plans.logger import plot_series
from tests.frames import tables

LINES = [
    ("m", "m/lascar/a.csv", 2, 1, "2.3.2024 4:05:06", "21,5", "007"),
    ("m", "m/lascar/a.csv", 3, 2, "2.3.2024 4:05:36", "21,7", None),
    ("m", "m/lascar/b.csv", 2, 1, "2.3.2024 4:05:06", "19,0", None),   # leading line without serial
    ("m", "m/lascar/b.csv", 3, 2, "2.3.2024 4:05:36", "19,5", " 12"),
    ("m", "m/lascar/b.csv", 4, 3, "2.3.2024 4:06:06", None, None),
    ("m", "m/lascar/c.csv", 2, 1, "2.3.2024 4:05:06", "30,0", "0007"),  # same device, exported twice
]


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, logger=LINES)


def test_ingest_fills_serial_within_file_only(t):
    got = {(r["source_file"][-5:], r["line_no"]): (r["Serial_Number"], r["sensor"], r["Temperature_C"])
           for r in logger.logger_ingest(t.logger_readings).collect()}
    assert got == {
        ("a.csv", 2): ("007", "Sensor_7", 21.5), ("a.csv", 3): ("007", "Sensor_7", 21.7),
        ("b.csv", 2): (None, None, 19.0), ("b.csv", 3): (" 12", "Sensor_12", 19.5),
        ("b.csv", 4): (" 12", "Sensor_12", None), ("c.csv", 2): ("0007", "Sensor_7", 30.0),
    }


def test_pivot_first_line_wins_and_all_sensors_are_keys(t):
    rows = {r["Time"]: r["sensor_values"] for r in logger.pivot_sensors(t.logger_readings).collect()}
    assert rows == {
        datetime(2024, 3, 2, 4, 5, 6): {"Sensor_12": None, "Sensor_7": 21.5},
        datetime(2024, 3, 2, 4, 5, 36): {"Sensor_12": 19.5, "Sensor_7": 21.7},
        datetime(2024, 3, 2, 4, 6, 6): {"Sensor_12": None, "Sensor_7": None},
    }


def test_pivot_error_policy_raises_on_repeated_cell(t):
    with pytest.raises(Exception, match="repeated logger cell"):
        logger.pivot_sensors(t.logger_readings, on_duplicate="error").collect()


def test_unparsable_logger_time_fails(spark):
    t = tables(spark, logger=[("m", "f", 2, 1, "2024-03-02 04:05:06", "1,0", "1")])
    with pytest.raises(Exception, match="unparsable|CANNOT_PARSE"):
        logger.logger_ingest(t.logger_readings).collect()


@pytest.mark.parametrize("n,ticks", [(5, 5), (19, 19), (25, 13), (100, 10), (1, 1)])
def test_plot_series_tick_counts(spark, n, ticks):
    rows = [("m", datetime(2024, 1, 1, 0, 0, i % 60) if i < 60 else datetime(2024, 1, 2, 0, i // 60, i % 60),
             {"Sensor_1": float(i)}) for i in range(n)]
    wide = spark.createDataFrame(rows, "machine string, Time timestamp_ntz, sensor_values map<string,double>")
    out = plot_series(wide).collect()
    assert sorted(r["x"] for r in out) == list(range(n))
    assert sum(r["tick_label"] is not None for r in out) == ticks
    first = min(out, key=lambda r: r["x"])
    assert first["tick_label"] == "2024-01-01 00:00"
