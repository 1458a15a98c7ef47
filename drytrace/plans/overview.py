"""Per-machine and per-setting overviews that put runs, readings, labels and sensors side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.operators.intervals import DEFAULT_BIN_SECONDS, valid_intervals
from drytrace.plans.alignment import labelled_recorder_readings, runs_of
from drytrace.plans.infrared import ir_block_mean
from drytrace.plans.logger import logger_lines
from drytrace.plans.sheets import attach_dryness, latest_sheet_files
from drytrace.session import sized_broadcast
from drytrace.sources.tables import SETTING_COLUMNS, Tables

SETTING_KEY = ("machine", *SETTING_COLUMNS)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str = "left") -> DataFrame:
    """Join on ``keys`` where nulls match nulls (settings with nulls form their own group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _labelled_by_setting(t: Tables, bin_seconds: int) -> DataFrame:
    """Labelled readings per machine and setting: count and mean air temperature, in one pass."""
    return labelled_recorder_readings(t, bin_seconds).groupBy(*SETTING_KEY).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("air_temp_c").alias("air_temp_mean")
    )


def _coverage(t: Tables, bin_seconds: int) -> DataFrame:
    runs = valid_intervals(runs_of(t)).groupBy(*SETTING_KEY).agg(F.count(F.lit(1)).alias("runs"))
    labels = attach_dryness(runs.select(*SETTING_KEY), t.weighing_sheets, t.machines)
    out = _null_safe_join(runs, _labelled_by_setting(t, bin_seconds), SETTING_KEY)
    return _null_safe_join(out, labels, SETTING_KEY)


def label_coverage(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per machine and setting of its valid runs: runs, labelled readings and the label itself."""
    return _coverage(t, bin_seconds).select(
        *SETTING_KEY, "runs", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "dryness", F.col("dryness").isNotNull().alias("labelled"),
    )


def setting_overview(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Label coverage rows beside the matching infrared blocks and the in-run air temperature."""
    cov = _coverage(t, bin_seconds).select(*SETTING_KEY, "dryness", "air_temp_mean")
    return with_infrared_mean(cov, t).select(*SETTING_KEY, "dryness", "ir_n", "ir_mean", "air_temp_mean")


def with_infrared_mean(rows: DataFrame, t: Tables) -> DataFrame:
    """Add ``ir_n`` and ``ir_mean``: samples and mean surface temperature of the row's machine and setting."""
    models = sized_broadcast(t.machines.select("machine", "model"))
    blocks = ir_block_mean(t.ir_samples).join(models, "machine")
    drum = blocks.where(F.col("model") == "drum").groupBy(
        "machine", "n_UL", F.col("T_dryness").alias("T_drying")
    ).agg(F.sum("n").alias("_dn"), F.sum(F.col("mean_ir") * F.col("n")).alias("_dsum"))
    impulse = blocks.where(F.col("model") == "impulse").groupBy(
        "machine", F.col("t_duration_impulse").alias("t_duration")
    ).agg(F.sum("n").alias("_in"), F.sum(F.col("mean_ir") * F.col("n")).alias("_isum"))
    d = rows.join(models, "machine", "left")
    d = d.join(sized_broadcast(drum), ["machine", "n_UL", "T_drying"], "left")
    d = d.join(sized_broadcast(impulse), ["machine", "t_duration"], "left")
    ir_n = F.when(F.col("model") == "drum", F.col("_dn")).when(F.col("model") == "impulse", F.col("_in"))
    ir_sum = F.when(F.col("model") == "drum", F.col("_dsum")).when(F.col("model") == "impulse", F.col("_isum"))
    d = d.withColumn("ir_n", F.coalesce(ir_n, F.lit(0)).cast("long")).withColumn(
        "ir_mean", F.when(F.col("ir_n") > 0, ir_sum / F.col("ir_n"))
    )
    return d.select(*rows.columns, "ir_n", "ir_mean")


def machine_overview(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """One row per machine: runs, readings, share in runs, labelled readings, sensors and sheet file."""
    runs = valid_intervals(runs_of(t)).groupBy("machine").agg(F.count(F.lit(1)).alias("runs"))
    readings = t.recorder_readings.groupBy("machine").agg(F.count(F.lit(1)).alias("readings"))
    labelled = labelled_recorder_readings(t, bin_seconds).groupBy("machine").agg(
        F.count(F.lit(1)).alias("in_runs"), F.count("dryness").alias("labelled")
    )
    sensors = logger_lines(t.logger_readings).groupBy("machine").agg(F.countDistinct("sensor").alias("sensors"))
    sheet = latest_sheet_files(t.weighing_sheets)
    out = t.machines.select("machine", "model")
    for part in (runs, readings, labelled, sensors, sheet):
        out = out.join(part, "machine", "left")
    counts = ("runs", "readings", "in_runs", "labelled", "sensors")
    return out.select(
        "machine", "model", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "sheet_file"
    )
