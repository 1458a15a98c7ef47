"""Small hand-built input tables in the stored schemas, for edge-case tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from drytrace.sources.tables import Tables

RUN_SCHEMA = ("machine string, source_file string, line_no bigint, start_time string, end_time string, "
              "n_UL bigint, T_drying bigint, t_duration bigint")
RECORDER_SCHEMA = ("machine string, source_file string, line_no bigint, Timestamp timestamp_ntz, "
                   "received_at timestamp_ntz, drum_speed_rpm double, air_temp_c double, humidity_pct double, "
                   "motor_current_a double, n_UL bigint, status string, alarm_text string")
SHEET_SCHEMA = ("machine string, source_file string, line_no bigint, n_UL bigint, T_drying bigint, "
                "t_duration string, n_set bigint, m_before string, m_after string, m_diff string, m_diff_mean string")
LOGGER_SCHEMA = ("machine string, source_file string, line_no bigint, Index bigint, Time string, "
                 "Temperature_C string, Serial_Number string")
MACHINE_SCHEMA = ("machine string, model string, site string, setting_columns array<string>, "
                  "commissioned timestamp_ntz, notes string")


def ts(text: str | None):
    return None if text is None else datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def recorder_rows(machine: str, times: list[str | None], file: str = "m/datarecorder/a.csv", n_ul=None):
    out = []
    for i, t in enumerate(times):
        out.append((machine, file, i + 2, ts(t), ts(t) if t else datetime(2025, 1, 1), 1.0, 20.0 + i, 30.0, 5.0,
                    n_ul, "RUN", None))
    return out


def tables(spark: SparkSession, runs=(), recorder=(), sheets=(), machines=(), logger=()) -> Tables:
    return Tables(spark, frames={
        "run_protocols": spark.createDataFrame(list(runs), RUN_SCHEMA),
        "recorder_readings": spark.createDataFrame(list(recorder), RECORDER_SCHEMA),
        "weighing_sheets": spark.createDataFrame(list(sheets), SHEET_SCHEMA),
        "machines": spark.createDataFrame(list(machines), MACHINE_SCHEMA),
        "logger_readings": spark.createDataFrame(list(logger), LOGGER_SCHEMA),
    })
