"""Run-protocol jobs: typed runs, logger intervals, line validation and overlapping runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drytrace.functions.parsing import minutes_between
from drytrace.operators.intervals import DEFAULT_BIN_SECONDS, overlapping_pairs, parse_intervals, valid_intervals
from drytrace.session import DEFAULT_BROADCAST_ROWS, sized_broadcast
from drytrace.sources.tables import SETTING_COLUMNS

RUN_KEY = ("machine", "run_source_file", "run_line_no")


def protocol_ingest(run_protocols: DataFrame) -> DataFrame:
    """Every protocol line typed, with ``run_order``: its 1-based place in the machine's start order."""
    runs = parse_intervals(run_protocols, SETTING_COLUMNS)
    w = Window.partitionBy("machine").orderBy(F.col("start_time").asc_nulls_last(), "run_source_file", "run_line_no")
    return runs.select(
        "machine", F.col("run_source_file").alias("source_file"), F.col("run_line_no").alias("line_no"),
        "start_time", "end_time", *SETTING_COLUMNS, F.row_number().over(w).cast("long").alias("run_order"),
    )


def scan_logger_protocol(logger_protocols: DataFrame) -> DataFrame:
    """Logger-protocol intervals with typed bounds; lines with both bounds blank are left out."""
    runs = parse_intervals(logger_protocols)
    return runs.where(F.col("start_time").isNotNull() | F.col("end_time").isNotNull()).select(
        "machine", F.col("run_source_file").alias("source_file"), F.col("run_line_no").alias("line_no"),
        "start_time", "end_time",
    )


def run_overlap_pairs(run_protocols: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Unordered pairs of valid runs of one machine sharing at least one instant."""
    return overlapping_pairs(parse_intervals(run_protocols), bin_seconds=bin_seconds)


def protocol_validation(run_protocols: DataFrame, machines: DataFrame,
                        bin_seconds: int = DEFAULT_BIN_SECONDS,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every protocol line with the defects that change alignment results.

    Overlap and nesting come from the binned pair join of valid runs, so only
    runs that actually meet are compared.
    """
    runs = parse_intervals(run_protocols, SETTING_COLUMNS)
    s, e = F.col("start_time"), F.col("end_time")
    pairs = overlapping_pairs(runs, bin_seconds=bin_seconds)
    ends = valid_intervals(runs).select(*RUN_KEY, "start_time", "end_time")
    a = ends.select(
        "machine", F.col("run_source_file").alias("a_source_file"), F.col("run_line_no").alias("a_line_no"),
        F.col("start_time").alias("a_s"), F.col("end_time").alias("a_e"),
    )
    b = ends.select(
        "machine", F.col("run_source_file").alias("b_source_file"), F.col("run_line_no").alias("b_line_no"),
        F.col("start_time").alias("b_s"), F.col("end_time").alias("b_e"),
    )
    p = pairs.join(a, ["machine", "a_source_file", "a_line_no"]).join(b, ["machine", "b_source_file", "b_line_no"])
    a_in_b = (F.col("a_s") >= F.col("b_s")) & (F.col("a_e") <= F.col("b_e"))
    b_in_a = (F.col("b_s") >= F.col("a_s")) & (F.col("b_e") <= F.col("a_e"))
    sides = p.select(
        "machine", F.col("a_source_file").alias("run_source_file"), F.col("a_line_no").alias("run_line_no"),
        a_in_b.alias("_inner"),
    ).unionByName(
        p.select(
            "machine", F.col("b_source_file").alias("run_source_file"), F.col("b_line_no").alias("run_line_no"),
            b_in_a.alias("_inner"),
        )
    )
    flags = sides.groupBy(*RUN_KEY).agg(F.lit(True).alias("_overlaps"), F.max("_inner").alias("_nested"))
    starts = runs.where(s.isNotNull()).groupBy("machine", "start_time").agg(F.count(F.lit(1)).alias("_same"))
    kinds = sized_broadcast(machines.select("machine", "setting_columns"), max_broadcast_rows)
    out = (
        runs.join(flags, list(RUN_KEY), "left")
        .join(starts, ["machine", "start_time"], "left")
        .join(kinds, "machine", "left")
    )
    blank = s.isNull() & e.isNull()
    listed = F.coalesce(F.col("setting_columns"), F.array().cast("array<string>"))
    missing = F.exists(
        listed,
        lambda c: (
            ((c == "n_UL") & F.col("n_UL").isNull())
            | ((c == "T_drying") & F.col("T_drying").isNull())
            | ((c == "t_duration") & F.col("t_duration").isNull())
        ),
    )
    return out.select(
        "machine", F.col("run_source_file").alias("source_file"), F.col("run_line_no").alias("line_no"),
        blank.alias("blank"),
        F.coalesce(s.isNotNull() & e.isNotNull() & (e < s), F.lit(False)).alias("end_before_start"),
        F.coalesce(F.col("_overlaps"), F.lit(False)).alias("overlaps"),
        F.coalesce(F.col("_nested"), F.lit(False)).alias("nested"),
        F.coalesce(F.col("_same") > 1, F.lit(False)).alias("same_start"),
        (~blank & missing).alias("missing_setting"),
        minutes_between(s, e).alias("minutes"),
    )
