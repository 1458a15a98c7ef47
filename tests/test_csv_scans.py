"""CSV folders read into the stored table shapes: line numbers, header alignment and dialects."""

from __future__ import annotations

import os

from drytrace.plans import logger
from drytrace.sources import csv_scans


def _write(root, rel, text, encoding="utf-8"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)
    return path


def test_protocols_align_by_header_and_keep_blank_lines(spark, scratch):
    a = _write(scratch, "m/protocoll_series/a.csv", "start_time;end_time;n_UL;T_drying\n1.3.2025 9:00;1.3.2025 9:30;870;0\n;\n")
    b = _write(scratch, "m/protocoll_series/b.csv", "T_drying;start_time;end_time;n_UL;extra\n40;2.3.2025 9:00;2.3.2025 9:30;1500;x\n")
    rows = sorted(tuple(r) for r in csv_scans.scan_protocol(spark, scratch, [a, b]).collect())
    assert rows == [
        ("m", "m/protocoll_series/a.csv", 2, "1.3.2025 9:00", "1.3.2025 9:30", 870, 0, None),
        ("m", "m/protocoll_series/a.csv", 3, None, None, None, None, None),
        ("m", "m/protocoll_series/b.csv", 2, "2.3.2025 9:00", "2.3.2025 9:30", 1500, 40, None),
    ]


def test_logger_dialect_by_position(spark, scratch):
    # The header carries a degree sign in the lab's single-byte code page.
    p = _write(scratch, "m/lascar/d.csv", "Nr;Zeit;Temperatur °C;Seriennummer\n1;02.03.2024 04:05:06;21,5;007\n2;02.03.2024 04:05:36;21,7;\n",
               encoding="latin-1")
    lines = csv_scans.scan_logger(spark, scratch, [p])
    got = [(r["line_no"], r["Time"], r["Temperature_C"], r["Serial_Number"]) for r in lines.orderBy("line_no").collect()]
    assert got == [(2, "02.03.2024 04:05:06", "21,5", "007"), (3, "02.03.2024 04:05:36", "21,7", None)]
    typed = {r["line_no"]: (r["Temperature_C"], r["sensor"]) for r in logger.logger_ingest(lines).collect()}
    assert typed == {2: (21.5, "Sensor_7"), 3: (21.7, "Sensor_7")}


def test_line_numbers_of_a_large_file_split_over_tasks(spark, scratch):
    body = "".join(f"{i};1.1.2025 0:00;1.1.2025 0:01\n" for i in range(1, 20001))
    p = _write(scratch, "m/protocoll_series/big.csv", "n_UL;start_time;end_time\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        rows = csv_scans.scan_protocol(spark, scratch, [p]).select("line_no", "n_UL").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r["line_no"] == r["n_UL"] + 1 for r in rows)


def test_quoted_line_breaks_in_files_split_over_tasks(spark, scratch):
    import csv
    import random

    draw = random.Random(6)
    cells = ["", "x", 'say ""no""'.replace('""', '"'), "a,b", "two\nlines", "\n\n", "three\n,\nlines", "é", "x" * 300]
    paths, expected = [], []
    for name in ("a.csv", "b.csv"):
        path = _write(scratch, f"m/datarecorder/{name}", "")
        names = draw.sample(["status", "alarm_text", "note\nof shift", "air_temp_c"], 4)
        with open(path, "w", encoding="utf-8", newline="") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow(names)
            for number in range(2, 3000):
                row = {n: "1.5" if n == "air_temp_c" else draw.choice(cells) for n in names}
                writer.writerow([row[n] for n in names])
                out.write("\n" if number % 50 == 0 else "")
                expected.append((f"m/datarecorder/{name}", number, row["status"] or None, row["alarm_text"] or None, 1.5, row["note\nof shift"] or None))
        paths.append(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        scanned = csv_scans.scan_recorder(spark, scratch, paths, others="more")
        rows = scanned.select("source_file", "line_no", "status", "alarm_text", "air_temp_c", scanned.more["note\nof shift"]).collect()
        assert scanned.rdd.getNumPartitions() > 20
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == sorted(expected)


def test_catalog_roles_and_failures(spark):
    from drytrace.sources.catalog import source_catalog

    schema = "path string, machine string, folder string, length long, modified timestamp_ntz"
    rows = [("m/protocoll_series/p.csv", "m", "protocoll_series", 1, None),
            ("m/DataRecorder_old/x.CSV", "m", "DataRecorder_old", 1, None),
            ("m/datarecorder/_tmp.csv", "m", "datarecorder", 1, None),
            ("m/protocoll_dryness/a.csv", "m", "protocoll_dryness", 1, None),
            ("m/protocoll_dryness/b.csv", "m", "protocoll_dryness", 1, None)]
    got = {r["path"]: (r["role"], r["readable"], r["latest"]) for r in source_catalog(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"m/protocoll_series/p.csv": ("protocol", True, False),
                   "m/DataRecorder_old/x.CSV": (None, False, False),
                   "m/datarecorder/_tmp.csv": ("recorder", False, False),
                   "m/protocoll_dryness/a.csv": ("weighings", True, False),
                   "m/protocoll_dryness/b.csv": ("weighings", True, True)}
    import pytest
    no_protocol = [("n/datarecorder/a.csv", "n", "datarecorder", 1, None)]
    with pytest.raises(Exception, match="lacks a protocol"):
        source_catalog(spark.createDataFrame(no_protocol, schema)).collect()
    twice = rows + [("m/Protocoll_Series/q.csv", "m", "Protocoll_Series", 1, None)]
    with pytest.raises(Exception, match="ambiguous"):
        source_catalog(spark.createDataFrame(twice, schema)).collect()


def test_list_files_builds_catalog_rows(spark, scratch):
    from drytrace.sources.catalog import list_files, source_catalog

    _write(scratch, "m/protocoll_series/p.csv", "start_time;end_time\n")
    _write(scratch, "m/protocoll_dryness/s1.csv", "n_UL\n")
    _write(scratch, "m/DataRecorder_old/old.CSV", "x\n")
    listed = list_files(spark, scratch)
    rows = {r["path"]: (r["machine"], r["folder"], r["length"]) for r in listed.collect()}
    assert rows == {"m/protocoll_series/p.csv": ("m", "protocoll_series", 20),
                    "m/protocoll_dryness/s1.csv": ("m", "protocoll_dryness", 5),
                    "m/DataRecorder_old/old.CSV": ("m", "DataRecorder_old", 2)}
    roles = {r["path"]: r["role"] for r in source_catalog(listed).collect()}
    assert roles["m/protocoll_dryness/s1.csv"] == "weighings" and roles["m/DataRecorder_old/old.CSV"] is None


def test_command_line_writes_a_job_result(spark, small_dir, scratch):
    from drytrace.__main__ import JOB_NAMES, main

    assert "labelled_recorder_readings" in JOB_NAMES and "Tables" not in JOB_NAMES
    out = os.path.join(scratch, "cli")
    main(["dryness_label_table", small_dir, out, "--format", "csv"])
    assert any(d.startswith("machine=") for d in os.listdir(out))


def test_ir_sheet_scan_feeds_block_means(spark, scratch):
    from drytrace.plans.infrared import ir_block_mean

    p = _write(scratch, "m/IR_temp/ir.csv",
               "sample_number;IR_temp;IR_mean;n_UL;T_dryness\n1;40,0;40,5;870;0\n2;41,0;;;\n3;;;;\n4;38,0;38,0;1500;40\n")
    lines = csv_scans.scan_ir_files(spark, scratch, [p])
    assert lines.count() == 4
    got = sorted((r["block_line_no"], r["n_UL"], r["n"], r["mean_ir"], r["differs"]) for r in ir_block_mean(lines).collect())
    assert got == [(2, 870, 2, 40.5, False), (5, 1500, 1, 38.0, False)]


def test_scans_and_options_reject_bad_calls(spark, scratch):
    import pytest

    from drytrace.plans.logger import logger_cells

    with pytest.raises(ValueError, match="no input files"):
        csv_scans.scan_protocol(spark, scratch, [])
    lines = spark.createDataFrame([], "machine string, source_file string, line_no long, Time timestamp_ntz, "
                                      "Temperature_C double, sensor string")
    with pytest.raises(ValueError, match="on_duplicate"):
        logger_cells(lines, on_duplicate="last")


def test_missing_required_column_fails_before_any_job(spark):
    import pytest

    from drytrace.sources.tables import Tables

    bad = spark.createDataFrame([("m", "f", 2)], "machine string, source_file string, line_no long")
    with pytest.raises(ValueError, match="Timestamp"):
        Tables(spark, frames={"recorder_readings": bad})


def test_wide_files_keep_all_channels_and_file_names(spark, scratch):
    names = ["Timestamp", *(f"channel_{i}" for i in range(70)), "air_temp_c"]
    cells = ["2025-01-01 00:00:00", *map(str, range(70)), "33.5"]
    path = _write(scratch, "m/datarecorder/a b+c.csv", ",".join(names) + "\n" + ",".join(cells) + "\n")
    row = csv_scans.scan_recorder(spark, scratch, [path], others="channels").first()
    assert (row["source_file"], row["air_temp_c"]) == ("m/datarecorder/a b+c.csv", 33.5)
    assert row["channels"] == {f"channel_{i}": str(i) for i in range(70)}


def test_listed_machines_without_files_fail(spark):
    import pytest

    from drytrace.sources.tables import require_machines

    machines = spark.createDataFrame([("a",), ("b",)], "machine string")
    lines = spark.createDataFrame([("a", 1), ("a", 2)], "machine string, line_no long")
    assert require_machines(lines, machines.where("machine = 'a'"), "protocol") is lines
    with pytest.raises(ValueError, match="machine b has no protocol files"):
        require_machines(lines, machines, "protocol")


def test_command_line_writes_sensor_columns_and_sorted_readings(spark, small_dir, scratch):
    from drytrace.__main__ import main

    for job in ("logger_run_table", "recorder_run_readings"):
        main([job, small_dir, os.path.join(scratch, job), "--format", "csv"])
    folder = os.path.join(scratch, "logger_run_table")
    part = next(os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.startswith("part-"))
    assert open(part).readline().startswith("Time,Sensor_")
    for d, _, files in os.walk(os.path.join(scratch, "recorder_run_readings")):
        texts = [open(os.path.join(d, f)).read().splitlines() for f in sorted(files) if f.startswith("part-")]
        times = [line.split(",")[2] for text in texts for line in text[1:] if line.count(",") == len(text[0].split(",")) - 1]
        assert times == sorted(times)
