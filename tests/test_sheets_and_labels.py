"""Weighing-sheet labels, first-match lookups, fill-down and block means on hand-built sheets."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from drytrace.plans import alignment, sheets
from tests.frames import recorder_rows, tables

MACHINES = [
    ("d", "drum", None, ["n_UL", "T_drying"], datetime(2024, 1, 1), None),
    ("i", "impulse", None, ["t_duration"], datetime(2024, 1, 1), None),
]
RUNS = [
    ("d", "d/p.csv", 2, "1.3.2025 9:00", "1.3.2025 9:30", 10, 0, None),
    ("d", "d/p.csv", 3, "1.3.2025 10:00", "1.3.2025 10:30", 20, 0, None),
    ("d", "d/p.csv", 4, "1.3.2025 11:00", "1.3.2025 11:30", None, 0, None),
    ("i", "i/p.csv", 2, "1.3.2025 9:00", "1.3.2025 9:30", None, None, 15),
    ("i", "i/p.csv", 3, "1.3.2025 10:00", "1.3.2025 10:30", None, None, 30),
    ("x", "x/p.csv", 2, "1.3.2025 9:00", "1.3.2025 9:30", 10, 0, None),  # machine not in the machine table
]
SHEETS = [
    # older file of d: superseded
    ("d", "d/protocoll_dryness/a.csv", 2, 10, 0, None, 1, "1,0", "2,0", "1,0", "9,9"),
    # latest file of d: key (0, 10) twice, the first wins; a blank m_before drops the (0, 20) block
    ("d", "d/protocoll_dryness/b.csv", 2, 10, 0, None, 1, "1,0", "1,5", "0,5", "0,5"),
    ("d", "d/protocoll_dryness/b.csv", 3, None, None, None, 2, "1,0", "1,5", "0,5", None),
    ("d", "d/protocoll_dryness/b.csv", 4, 10, 0, None, 1, "1,0", "1,9", "0,9", "0,9"),
    ("d", "d/protocoll_dryness/b.csv", 5, 20, 0, None, 1, " ", "1,9", "0,9", "0,7"),
    ("i", "i/protocoll_dryness/a.csv", 2, None, None, " 15 s", 1, "1,0", "1,25", "0,25", "0,25"),
    ("i", "i/protocoll_dryness/a.csv", 3, None, None, None, None, "0", "0", "0", None),
    ("i", "i/protocoll_dryness/a.csv", 4, None, None, "30", 1, "1,0", "1,75", "0,75", "0,75"),
]
REC = (recorder_rows("d", ["2025-03-01 09:10:00", "2025-03-01 10:10:00", "2025-03-01 11:10:00"], file="d/r.csv")
       + recorder_rows("i", ["2025-03-01 09:10:00", "2025-03-01 10:10:00"], file="i/r.csv")
       + recorder_rows("x", ["2025-03-01 09:10:00"], file="x/r.csv"))


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark, runs=RUNS, recorder=REC, sheets=SHEETS, machines=MACHINES)


def labels(df):
    return {(r["machine"], str(r["Timestamp"])[11:16]): r["dryness"] for r in df.collect()}


def test_flagship_labels_first_match_latest_file_and_unit_keys(t):
    got = labels(alignment.labelled_recorder_readings(t))
    assert got == {("d", "09:10"): 0.5, ("d", "10:10"): None, ("d", "11:10"): None,
                   ("i", "09:10"): 0.25, ("i", "10:10"): 0.75, ("x", "09:10"): None}


def test_single_key_without_normalisation_matches_bare_numbers_only(t):
    assert labels(alignment.lookup_single_key(t, normalize_keys=False)) == {("i", "09:10"): None, ("i", "10:10"): 0.75}
    assert labels(alignment.lookup_single_key(t)) == {("i", "09:10"): 0.25, ("i", "10:10"): 0.75}


def test_lookups_preserve_row_count(t):
    assert alignment.lookup_auto_key(t).count() == alignment.interval_filter(t).count() == 6
    assert alignment.lookup_composite_key(t).count() == 3


def test_label_table_keeps_complete_lines_and_normalises_keys(t):
    rows = sorted(tuple(r) for r in sheets.dryness_label_table(t.weighing_sheets, t.machines).collect())
    assert rows == [
        ("d", "d/protocoll_dryness/b.csv", 2, 10, 0, None, 0.5),
        ("d", "d/protocoll_dryness/b.csv", 4, 10, 0, None, 0.9),
        ("i", "i/protocoll_dryness/a.csv", 2, None, None, 15, 0.25),
        ("i", "i/protocoll_dryness/a.csv", 4, None, None, 30, 0.75),
    ]


def test_fill_down_stays_within_files(spark):
    sheet = [
        ("m", "f1", 2, 7, None, None, 1, "1", "1", "0", "0,1"),
        ("m", "f1", 3, None, None, None, 2, "1", "1", "0", None),
        ("m", "f2", 2, None, None, None, 1, "1", "1", "0", None),
        ("m", "f2", 3, 8, None, "5s", 2, "1", "1", "0", " "),
        ("m", "f2", 4, None, None, None, 3, "1", "1", "0", None),
    ]
    t = tables(spark, sheets=sheet)
    got = sorted((r["source_file"], r["line_no"], r["n_UL"], r["t_duration"], r["m_diff_mean"])
                 for r in sheets.forward_fill_sheet(t.weighing_sheets).collect())
    assert got == [("f1", 2, 7, None, "0,1"), ("f1", 3, 7, None, "0,1"), ("f2", 2, None, None, None),
                   ("f2", 3, 8, "5s", None), ("f2", 4, 8, "5s", None)]


def test_fill_down_across_chunks_matches_single_chunk(spark):
    from drytrace.operators.fill import fill_down

    rows = [("f", i, (i if i % 7 == 0 else None)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, v long")
    small = {r["line_no"]: r["v"] for r in fill_down(df, ["v"], chunk_lines=5).collect()}
    big = {r["line_no"]: r["v"] for r in fill_down(df, ["v"], chunk_lines=10_000).collect()}
    assert small == big
    assert small[6] is None and small[7] == 7 and small[13] == 7 and small[199] == 196


def test_block_mean_skips_placeholder_lines(spark):
    sheet = [
        ("m", "f", 2, None, None, "10s", 1, "1,0", "2,0", "1,0", "1,5"),
        ("m", "f", 3, None, None, None, 2, "1,0", "3,0", "2,0", None),
        ("m", "f", 4, None, None, None, None, "0", "0", "0", None),
    ]
    t = tables(spark, sheets=sheet)
    (row,) = sheets.dryness_block_mean(t.weighing_sheets).collect()
    assert (row["t_duration"], row["n_lines"], row["mean_m_diff"], row["stored_mean"], row["differs"]) == (
        10, 2, 1.5, 1.5, False)
    md = {r["line_no"]: (float(r["computed"]), r["mismatch"]) for r in sheets.mass_difference(t.weighing_sheets).collect()}
    assert md == {2: (1.0, False), 3: (2.0, False), 4: (0.0, False)}


def test_mass_difference_flags_disagreeing_stored_value(spark):
    t = tables(spark, sheets=[("m", "f", 2, 1, 1, None, 1, "2,1950", "3,2388", "0,2492", "0,2")])
    (row,) = sheets.mass_difference(t.weighing_sheets).collect()
    assert float(row["computed"]) == pytest.approx(1.0438) and row["mismatch"] is True
    assert sheets.mass_difference(t.weighing_sheets).schema["computed"].dataType.simpleString() == "decimal(18,6)"
    assert F is not None
