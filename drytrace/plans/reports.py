"""Recorder and run reports: coverage, per-run statistics, delivery defects and numbering.

All per-run reports share one tagging pass (each in-run reading gets its
winning run) and then aggregate by run with partial aggregation, so the only
shuffle carries one partial row per run and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drytrace.functions.parsing import (
    TICK_LABEL_FORMAT,
    micros_between,
    normalise_status,
    seconds_between,
    time_bin,
)
from drytrace.operators.intervals import (
    DEFAULT_BIN_SECONDS,
    asof_run,
    containing_run,
    valid_intervals,
)
from drytrace.operators.ordinal import number_rows
from drytrace.plans.alignment import IDENTITY, interval_filter, runs_of
from drytrace.sources.tables import RECORDER_CHANNELS, RECORDER_COLUMNS, Tables

RUN_ID = ("machine", "run_source_file", "run_line_no")
NULL_BUCKET = 2**62  # sorts rows with a null time after every real time bin
DEFAULT_LATENESS_SECONDS = 3600


def _with_run_id(df: DataFrame) -> DataFrame:
    return df.withColumn("run_source_file", F.col("_run.run_source_file")).withColumn(
        "run_line_no", F.col("_run.run_line_no")
    )


def tagged_readings(t: Tables, columns: tuple[str, ...], payload: tuple[str, ...] = (),
                    bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """In-run readings (selected columns) with ``run_source_file, run_line_no`` of the winning run."""
    rec = t.recorder_readings.select(*dict.fromkeys(("machine", "Timestamp", *columns)))
    return _with_run_id(containing_run(rec, runs_of(t), payload=payload, bin_seconds=bin_seconds))


def run_reading_stats(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per valid run: readings it wins and summary values of the main channels (0 / null when none)."""
    tagged = tagged_readings(t, RECORDER_CHANNELS, bin_seconds=bin_seconds)
    stats = tagged.groupBy(*RUN_ID).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("air_temp_c").alias("avg_air_temp_c"),
        F.min("air_temp_c").alias("min_air_temp_c"),
        F.max("air_temp_c").alias("max_air_temp_c"),
        F.avg("drum_speed_rpm").alias("avg_drum_speed_rpm"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.avg("motor_current_a").alias("avg_motor_current_a"),
    )
    runs = valid_intervals(runs_of(t)).select(*RUN_ID, "start_time", "end_time")
    out = runs.join(stats, list(RUN_ID), "left")
    return out.select(
        *RUN_ID, "start_time", "end_time", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "avg_air_temp_c", "min_air_temp_c", "max_air_temp_c", "avg_drum_speed_rpm", "avg_humidity_pct",
        "avg_motor_current_a",
    )


def run_status_profile(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per winning run and unified status spelling: how many readings carry it."""
    tagged = tagged_readings(t, ("status",), bin_seconds=bin_seconds)
    return tagged.groupBy(*RUN_ID, normalise_status("status").alias("status")).agg(
        F.count(F.lit(1)).alias("readings")
    )


def setpoint_echo_check(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per winning run: readings echoing an ``n_UL`` and how many disagree with the run's ``n_UL``."""
    rec = t.recorder_readings.select("machine", "Timestamp", F.col("n_UL").alias("_echo")).where(
        F.col("_echo").isNotNull()
    )
    tagged = _with_run_id(containing_run(rec, runs_of(t), payload=("n_UL",), bin_seconds=bin_seconds))
    run_n = F.col("_run.n_UL")
    differing = run_n.isNull() | (F.col("_echo") != run_n)
    return tagged.groupBy(*RUN_ID).agg(
        F.first(run_n).alias("run_n_UL"),
        F.count(F.lit(1)).alias("echoed"),
        F.count(F.when(differing, F.lit(1))).alias("differing"),
    )


def approx_run_quantiles(t: Tables, accuracy: int = 10_000, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per winning run: exact count and approximate median and 90th percentile of air temperature.

    ``percentile_approx`` returns data values with rank error at most
    ``n / accuracy``, well inside one percent of the run's readings.
    """
    tagged = tagged_readings(t, ("air_temp_c",), bin_seconds=bin_seconds).where(F.col("air_temp_c").isNotNull())
    q = F.percentile_approx("air_temp_c", [0.5, 0.9], accuracy)
    return tagged.groupBy(*RUN_ID).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *RUN_ID, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_daily_distinct_timestamps(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Per machine and day: exact rows and a HyperLogLog estimate of distinct reading times."""
    rec = t.recorder_readings.where(F.col("Timestamp").isNotNull())
    return rec.groupBy("machine", F.to_date("Timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("Timestamp", rsd).alias("distinct_times"),
    )


def readings_outside_runs(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per machine and day (null day for null times): readings inside and outside runs."""
    rec = t.recorder_readings.select("machine", "Timestamp")
    tagged = containing_run(rec, runs_of(t), matched_only=False, bin_seconds=bin_seconds)
    inside = F.col("_run").isNotNull()
    return tagged.groupBy("machine", F.to_date("Timestamp").alias("day")).agg(
        F.count(F.when(inside, F.lit(1))).alias("in_runs"),
        F.count(F.when(~inside, F.lit(1))).alias("outside"),
    )


def recorder_dedup(t: Tables) -> DataFrame:
    """One row per distinct recorder row (all columns, nulls equal) with its number of copies."""
    return t.recorder_readings.select(*RECORDER_COLUMNS).groupBy(*RECORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")
    )


def duplicate_readings_report(t: Tables) -> DataFrame:
    """Per machine: rows, distinct rows, extra copies, files and times recorded by several distinct rows.

    Rows are compared by 128 bits of hashes over all their columns, so only these and the time are shuffled.
    """
    rec = t.recorder_readings
    # The hash skips nulls, so each value is preceded by whether it is one.
    cells = [x for c in RECORDER_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    rows = rec.select("machine", "Timestamp", F.xxhash64(*cells).alias("_a"), F.xxhash64(F.lit(1), *cells).alias("_b"))
    distinct = rows.groupBy("machine", "Timestamp", "_a", "_b").agg(F.count(F.lit(1)).alias("_copies"))
    per_time = distinct.groupBy("machine", "Timestamp").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_copies").alias("_copies"))
    per_machine = per_time.groupBy("machine").agg(
        F.sum("_copies").alias("rows"), F.sum("_rows").alias("distinct_rows"),
        F.count(F.when(F.col("Timestamp").isNotNull() & (F.col("_rows") >= 2), F.lit(1))).alias("repeated_timestamps"),
    )
    files = rec.groupBy(F.col("machine").alias("_machine")).agg(F.countDistinct("source_file").alias("files"))
    return per_machine.join(files, F.col("machine").eqNullSafe(F.col("_machine"))).select(
        "machine", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "files", "repeated_timestamps",
    )


def late_arrivals_report(t: Tables, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """Per machine: rows, rows that reached the store more than ``lateness`` after measuring, and delays."""
    rec = t.recorder_readings
    delay_us = micros_between("Timestamp", "received_at")
    late = F.col("Timestamp").isNotNull() & (delay_us > F.lit(lateness_seconds * 1_000_000))
    return rec.groupBy("machine").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.countDistinct(F.when(late, F.col("source_file"))).alias("late_files"),
        F.floor(F.max(delay_us) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def asof_vs_interval_mismatch(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Readings inside some run that the as-of run test drops, with covering count and as-of run."""
    runs = runs_of(t)
    rec = t.recorder_readings.select(*IDENTITY)
    covered = containing_run(rec, runs, count_covering=True, bin_seconds=bin_seconds).drop("_run")
    with_asof = asof_run(covered, runs)
    a = F.col("_run")
    kept_by_asof = a.isNotNull() & a["end_time"].isNotNull() & (F.col("Timestamp") <= a["end_time"])
    return with_asof.where(~F.coalesce(kept_by_asof, F.lit(False))).select(
        *IDENTITY, F.col("_covering").alias("covering_runs"),
        a["run_source_file"].alias("asof_source_file"), a["run_line_no"].alias("asof_line_no"),
    )


def _reading_bucket(bin_seconds: int = DEFAULT_BIN_SECONDS):
    """Ordered buckets of readings: the hour bin of the time; null times last, one bucket per file."""
    return F.struct(
        F.coalesce(time_bin("Timestamp", bin_seconds), F.lit(NULL_BUCKET)).alias("b"),
        F.when(F.col("Timestamp").isNull(), F.col("source_file")).alias("f"),
    )


def _reading_order():
    """Time order of readings: ``Timestamp`` (nulls last), then source order."""
    return (F.col("Timestamp").asc_nulls_last(), "source_file", "line_no")


def recorder_ingest(t: Tables) -> DataFrame:
    """Every delivered recorder line with ``pos``: its 0-based place in the machine's time order.

    Channel NaNs become null.  Order is ``Timestamp`` (nulls last), then
    ``source_file, line_no``; repeated deliveries take consecutive positions.
    """
    rec = t.recorder_readings.select(
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in RECORDER_CHANNELS else F.col(c)
          for c in RECORDER_COLUMNS]
    )
    return number_rows(rec, ["machine"], _reading_order(), _reading_bucket(), name="pos")


def gapless_index(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """In-run readings numbered ``x = 0..n-1`` per machine in time order, closing gaps between runs."""
    rows = interval_filter(t, bin_seconds)
    numbered = number_rows(rows, ["machine"], _reading_order(), _reading_bucket())
    return numbered.select("machine", "x", "source_file", "line_no", "Timestamp")


def stride_sample(t: Tables, ticks: int = 10, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Evenly spaced axis ticks: rows of the gap-free series whose ``x`` is a multiple of ``max(n // ticks, 1)``."""
    rows = interval_filter(t, bin_seconds)
    numbered = number_rows(rows, ["machine"], _reading_order(), _reading_bucket(), with_total=True)
    step = F.greatest(F.floor(F.col("_n") / ticks), F.lit(1))
    return numbered.where(F.col("x") % step == 0).select(
        "machine", "x", "Timestamp", F.date_format("Timestamp", TICK_LABEL_FORMAT).alias("label")
    )


def recorder_sampling_gaps(t: Tables, gap_seconds: int = 60) -> DataFrame:
    """Per machine and day: readings, distinct times, the largest gap between consecutive
    distinct reading times (seconds) and how many gaps exceed ``gap_seconds``.

    A gap that spans midnight counts for the day on which it ends.  Within a day the window runs over distinct times;
    from day to day only each day's first and last time are compared, so no task holds a machine's whole history.
    """
    rec = t.recorder_readings.where(F.col("Timestamp").isNotNull()).select(
        "machine", F.to_date("Timestamp").alias("day"), "Timestamp"
    )
    per_time = rec.groupBy("machine", "day", "Timestamp").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("machine", "day").orderBy("Timestamp")
    per_day = per_time.withColumn("_gap", seconds_between(F.lag("Timestamp").over(w), F.col("Timestamp"))).groupBy("machine", "day").agg(
        F.sum("_n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("distinct_times"),
        F.max("_gap").alias("_inner_gap"),
        F.count(F.when(F.col("_gap") > gap_seconds, F.lit(1))).alias("_inner_gaps"),
        F.min("Timestamp").alias("_first"), F.max("Timestamp").alias("_last"),
    )
    night = seconds_between(F.lag("_last").over(Window.partitionBy("machine").orderBy("day")), F.col("_first"))
    return per_day.withColumn("_night", night).select(
        "machine", "day", "readings", "distinct_times",
        F.greatest("_inner_gap", "_night").alias("max_gap_seconds"),
        (F.col("_inner_gaps") + F.when(F.col("_night") > gap_seconds, 1).otherwise(0)).alias("long_gaps"),
    )


def run_coverage_check(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per valid run: protocol length beside the span its winning readings actually cover.

    ``first_reading``/``last_reading`` bound the readings the run wins;
    ``covered_share`` is their span over the protocol span (null for a run of
    zero length or without readings).  Runs whose recorder data starts late or
    stops early stand out with a low share.
    """
    tagged = tagged_readings(t, ("Timestamp",), bin_seconds=bin_seconds)
    spans = tagged.groupBy(*RUN_ID).agg(
        F.count(F.lit(1)).alias("readings"), F.min("Timestamp").alias("first_reading"),
        F.max("Timestamp").alias("last_reading"),
    )
    runs = valid_intervals(runs_of(t)).select(*RUN_ID, "start_time", "end_time")
    out = runs.join(spans, list(RUN_ID), "left")
    protocol = seconds_between("start_time", "end_time")
    covered = seconds_between("first_reading", "last_reading")
    return out.select(
        *RUN_ID, "start_time", "end_time", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        "first_reading", "last_reading", (protocol / 60).cast("long").alias("protocol_minutes"),
        F.when(protocol > 0, covered / protocol).alias("covered_share"),
    )
