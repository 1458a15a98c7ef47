"""Result files of machines with unusual names and of cells with line breaks, and gaps between days."""

from __future__ import annotations

import os

from drytrace.plans.reports import recorder_sampling_gaps
from drytrace.sources.sinks import read_machine_csv, read_wide_csv, write_machine_csv, write_wide_csv
from tests.frames import recorder_rows, tables


def test_machine_names_and_line_breaks_survive(spark, scratch):
    rows = [(1, "a\nb, \"c\"", "007"), (2, None, "Drum 1"), (3, "x", "Drum 1")]
    frame = spark.createDataFrame(rows, "line_no long, alarm_text string, machine string")
    path = os.path.join(scratch, "alarms")
    write_machine_csv(frame, path)
    assert sorted(map(tuple, read_machine_csv(spark, path, frame.schema).collect()), key=str) == sorted(rows, key=str)


def test_wide_files_keep_machine_names(spark, scratch):
    wide = spark.sql("select m machine, timestamp_ntz'2025-01-01 00:00:00' Time, map('Sensor_1', 1.5d) sensor_values from values ('007'), ('Drum 1') t(m)")
    path = os.path.join(scratch, "wide")
    write_wide_csv(wide, path)
    assert {(r.machine, r.sensor_values["Sensor_1"]) for r in read_wide_csv(spark, path).collect()} == {("007", 1.5), ("Drum 1", 1.5)}


def test_a_gap_over_midnight_is_reported(spark):
    times = ["2025-01-01 21:59:30", "2025-01-01 22:00:00", "2025-01-02 08:00:00", "2025-01-02 08:00:30"]
    report = {str(r.day): (r.max_gap_seconds, r.long_gaps) for r in recorder_sampling_gaps(tables(spark, recorder=recorder_rows("m", times))).collect()}
    assert report == {"2025-01-01": (30, 0), "2025-01-02": (36000, 1)}
