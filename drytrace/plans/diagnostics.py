"""Reports that compare sources with each other: protocols, power and heat, sensor drift, forgotten runs, minute tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drytrace.functions.parsing import micros_between, minutes_between, seconds_between, time_bin
from drytrace.operators.fill import fill_down
from drytrace.operators.intervals import DEFAULT_BIN_SECONDS, containing_run, parse_intervals, valid_intervals
from drytrace.plans.alignment import runs_of
from drytrace.plans.logger import DAY_SECONDS, logger_cells, logger_lines, sensor_dictionary
from drytrace.plans.overview import with_infrared_mean
from drytrace.plans.sheets import attach_dryness
from drytrace.session import sized_broadcast
from drytrace.sources.tables import RECORDER_CHANNELS, SETTING_COLUMNS, Tables

RUN_ID = ("machine", "run_source_file", "run_line_no")
MINUTE = 60
WORKING = ("RUN", "HEAT", "COOL")


def _status(column: str = "status") -> Column:
    return F.upper(F.regexp_replace(column, r"^\s+|\s+$", ""))


def real_number(column: str) -> Column:
    """The value, or null where it isn't a number."""
    return F.when(~F.isnan(column), F.col(column))


def delivered_once(recorder: DataFrame, *columns: str) -> DataFrame:
    """Timed recorder rows, each line of a file once however often it was delivered."""
    rows = recorder.where(F.col("Timestamp").isNotNull()).select("machine", "source_file", "line_no", "Timestamp", *columns)
    return rows.dropDuplicates(["source_file", "line_no"])


def minute_start(minute: Column) -> Column:
    """The first instant of a minute bin."""
    return (F.lit("2000-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(mins=minute)).cast("timestamp_ntz")


def protocol_reconciliation(run_protocols: DataFrame, logger_protocols: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Each logger interval beside the run with which it shares the most time, and what has no partner.

    Ties go to the earlier start, then to the smaller file and line.  Runs and intervals meet only in the time bin where
    their common time begins, so no pair without common time is formed.
    """
    runs = valid_intervals(parse_intervals(run_protocols))
    names = {"run_source_file": "logger_source_file", "run_line_no": "logger_line_no", "start_time": "from_time", "end_time": "to_time"}
    intervals = valid_intervals(parse_intervals(logger_protocols)).withColumnsRenamed(names)
    bins = lambda a, b: F.explode(F.sequence(time_bin(a, bin_seconds), time_bin(b, bin_seconds)))
    met = runs.withColumn("bin", bins("start_time", "end_time")).join(intervals.withColumn("bin", bins("from_time", "to_time")), ["machine", "bin"])
    begin, end = F.greatest("start_time", "from_time"), F.least("end_time", "to_time")
    met = met.where((begin < end) & (F.col("bin") == time_bin(begin, bin_seconds))).withColumn("shared_min", minutes_between(begin, end))
    best = F.struct((-micros_between(begin, end)).alias("order"), "start_time", "run_source_file", "run_line_no", "end_time", "shared_min")
    partners = met.groupBy("machine", "logger_source_file", "logger_line_no").agg(F.min(best).alias("run"))
    paired = intervals.join(partners, ["machine", "logger_source_file", "logger_line_no"], "left").select(
        "machine", "run.run_source_file", "run.run_line_no", "logger_source_file", "logger_line_no",
        minutes_between("run.start_time", "from_time").alias("start_shift_min"), minutes_between("run.end_time", "to_time").alias("end_shift_min"), "run.shared_min")
    alone = runs.select(*RUN_ID).join(paired.select(*RUN_ID), list(RUN_ID), "left_anti")
    return paired.unionByName(alone, allowMissingColumns=True)


def run_energy_profile(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per valid run: motor charge in ampere-hours and heating time in seconds, with settings and dryness.

    Current is integrated linearly between consecutive times that have one; a heating time counts up to the machine's
    next time.  Only stretches between two times of the same run count; without any the value is null.
    """
    rows = delivered_once(t.recorder_readings, "motor_current_a", "status").withColumn("current", real_number("motor_current_a"))
    times = rows.groupBy("machine", "Timestamp").agg(F.avg("current").alias("current"), F.max(F.coalesce(_status() == "HEAT", F.lit(False))).alias("heats"))
    won = containing_run(times, runs_of(t), bin_seconds=bin_seconds)
    won = won.select("machine", "Timestamp", "current", "heats", F.col("_run.run_source_file").alias("run_source_file"), F.col("_run.run_line_no").alias("run_line_no"))
    here = F.struct("Timestamp", "run_source_file", "run_line_no", "current", "heats")
    # Times outside of runs never lie between two times of one run, so the times of runs suffice.
    pairs = fill_down(won.withColumn("last", here).withColumn("charged", F.when(F.col("current").isNotNull(), here)), ["last", "charged"], by=("machine",),
                      order="Timestamp", chunk=time_bin("Timestamp", DAY_SECONDS), above_only=True)
    same = lambda c: (F.col(f"{c}.run_source_file") == F.col("run_source_file")) & (F.col(f"{c}.run_line_no") == F.col("run_line_no"))
    charge = (F.col("current") + F.col("charged.current")) / 2 * micros_between("charged.Timestamp", "Timestamp") / 3.6e9
    heating = F.when(F.col("last.heats"), micros_between("last.Timestamp", "Timestamp") / 1e6).otherwise(0.0)
    sums = pairs.groupBy(*RUN_ID).agg(F.sum(F.when(same("charged"), charge)).alias("charge_ah"), F.sum(F.when(same("last"), heating)).alias("heating_s"))
    runs = attach_dryness(valid_intervals(runs_of(t)).select(*RUN_ID, *SETTING_COLUMNS), t.weighing_sheets, t.machines)
    return runs.join(sums, list(RUN_ID), "left").select(*RUN_ID, *SETTING_COLUMNS, "charge_ah", "heating_s", "dryness")


def sensor_drift_report(logger: DataFrame, recorder: DataFrame, limit: float = 1.0) -> DataFrame:
    """Per logger sensor and week: mean offset against the recorder's air temperature, and its change since the first week.

    Both are averaged by minute first, and only minutes in which both have values count.  A sensor drifts when its offset
    has moved by more than ``limit`` degrees.
    """
    minute = lambda c: time_bin(c, MINUTE).alias("minute")
    cells = logger_cells(logger_lines(logger)).where("value is not null").groupBy("machine", "sensor", minute("Time")).agg(F.avg("value").alias("own"))
    air = delivered_once(recorder, "air_temp_c").groupBy("machine", minute("Timestamp")).agg(F.avg(real_number("air_temp_c")).alias("air")).where("air is not null")
    day = F.to_date(minute_start(F.col("minute")))
    weeks = (cells.join(air, ["machine", "minute"]).groupBy("machine", "sensor", F.date_sub(day, F.weekday(day)).alias("week"))
             .agg(F.count("*").alias("minutes"), F.avg(F.col("own") - F.col("air")).alias("offset_c")))
    first = F.first("offset_c").over(Window.partitionBy("machine", "sensor").orderBy("week"))
    return weeks.withColumn("drift_c", F.col("offset_c") - first).withColumn("drifting", F.abs("drift_c") > limit)


def missing_run_candidates(t: Tables, working: Sequence[str] = WORKING, most_gap_seconds: int = 300, least_seconds: int = 120,
                           bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Stretches of times at which a machine worked outside of any run: start, end and number of distinct times.

    A time within a run or without work ends a stretch, and so does a gap of more than ``most_gap_seconds``.  Stretches
    shorter than ``least_seconds`` are left out.
    """
    rows = t.recorder_readings.where(F.col("Timestamp").isNotNull())
    times = rows.groupBy("machine", "Timestamp").agg(F.max(F.coalesce(_status().isin(list(working)), F.lit(False))).alias("works"))
    tagged = containing_run(times, runs_of(t), matched_only=False, bin_seconds=bin_seconds)
    free = tagged.select("machine", "Timestamp", (F.col("works") & F.col("_run").isNull()).alias("free"))
    chunk = time_bin("Timestamp", DAY_SECONDS)
    before = fill_down(free.withColumn("last", F.struct("Timestamp", "free")), ["last"], by=("machine",), order="Timestamp", chunk=chunk, above_only=True)
    goes_on = F.col("last.free") & (seconds_between("last.Timestamp", "Timestamp") <= most_gap_seconds)
    begun = before.where("free").select("machine", "Timestamp", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("Timestamp")).alias("start_time"))
    stretches = fill_down(begun, ["start_time"], by=("machine",), order="Timestamp", chunk=chunk)
    found = stretches.groupBy("machine", "start_time").agg(F.max("Timestamp").alias("end_time"), F.count("*").alias("readings"))
    return found.where(seconds_between("start_time", "end_time") >= least_seconds)


def synchronised_sensor_table(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per run and minute: means of the recorder channels and of every logger sensor, with the run's infrared mean and label.

    ``readings`` counts the recorder lines that the run wins in that minute.  Sensors without a value there are null; a
    machine without sensors has an empty map.
    """
    runs = runs_of(t)
    rows = delivered_once(t.recorder_readings, *RECORDER_CHANNELS)
    won = containing_run(rows, runs, bin_seconds=bin_seconds).withColumn("minute", time_bin("Timestamp", MINUTE))
    minutes = won.groupBy("machine", F.col("_run.run_source_file").alias("run_source_file"), F.col("_run.run_line_no").alias("run_line_no"), "minute").agg(
        F.count("*").alias("readings"), *[F.avg(real_number(c)).alias(c) for c in RECORDER_CHANNELS])
    lines = logger_lines(t.logger_readings)
    cells = logger_cells(lines).where("value is not null").groupBy("machine", time_bin("Time", MINUTE).alias("minute"), "sensor").agg(F.avg("value").alias("value"))
    cells = cells.groupBy("machine", "minute").agg(F.map_from_entries(F.collect_list(F.struct("sensor", "value"))).alias("cells"))
    about = attach_dryness(valid_intervals(runs).select(*RUN_ID, *SETTING_COLUMNS), t.weighing_sheets, t.machines)
    about = sized_broadcast(with_infrared_mean(about, t).drop("ir_n"))
    joined = minutes.join(cells, ["machine", "minute"], "left").join(sensor_dictionary(lines), "machine", "left").join(about, list(RUN_ID))
    sensors = F.coalesce("sensors", F.array().cast("array<string>"))
    values = F.map_from_arrays(sensors, F.transform(sensors, lambda s: F.try_element_at("cells", s)))
    return joined.select(*RUN_ID, minute_start(F.col("minute")).alias("minute"), *SETTING_COLUMNS, "readings", *RECORDER_CHANNELS,
                         values.alias("sensor_values"), "ir_mean", "dryness")
