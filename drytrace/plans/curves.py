"""Reports that compare curves minute by minute: wrongly set clocks, failed trials, sensors that move together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drytrace.functions.parsing import minutes_between, time_bin
from drytrace.operators.intervals import DEFAULT_BIN_SECONDS, containing_run
from drytrace.plans.alignment import runs_of
from drytrace.plans.diagnostics import MINUTE, RUN_ID, delivered_once, minute_start, real_number, synchronised_sensor_table
from drytrace.plans.logger import logger_cells, logger_lines
from drytrace.session import cut_lineage, sized_broadcast
from drytrace.sources.tables import RECORDER_CHANNELS, SETTING_COLUMNS, Tables

DAY_MINUTES = 1440
#: A curve that varies less than this is flat and correlates with nothing.
FLAT = 1e-6
#: Correlations this close to the best one are equally good.
EQUAL_FIT = 1e-9


def shifted_fits(own: np.ndarray, other: np.ndarray, least_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of ``own`` with each stretch of the longer curve ``other``, and the number of pairs; NaN stands for no value.

    The correlation is NaN with fewer than ``least_pairs`` pairs, or if one side is flat among them.
    """
    other = np.lib.stride_tricks.sliding_window_view(other, len(own))
    both = ~np.isnan(own) & ~np.isnan(other)
    n = both.sum(axis=1)
    sides, flat = [], n < max(least_pairs, 1)
    for side in (np.broadcast_to(own, other.shape), other):
        flat |= np.where(both, side, -np.inf).max(axis=1) - np.where(both, side, np.inf).min(axis=1) < FLAT
        mean = np.where(both, side, 0).sum(axis=1) / np.maximum(n, 1)
        sides.append(np.where(both, side - mean[:, None], 0))
    x, y = sides
    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.where(flat, np.nan, np.clip((x * y).sum(axis=1) / np.where(flat, 1, scale), -1, 1)), n


def best_shift(fits: np.ndarray) -> int | None:
    """The shift with the greatest fit, of equally good ones the nearest to 0, then the negative one; ``fits`` is centred on 0."""
    if np.isnan(fits).all():
        return None
    good = np.flatnonzero(fits >= np.nanmax(fits) - EQUAL_FIT) - len(fits) // 2
    return int(min(good, key=lambda s: (abs(s), s)))


def clock_offset_report(logger: DataFrame, recorder: DataFrame, most_minutes: int = 30, least_pairs: int = 10) -> DataFrame:
    """Per logger sensor and day: the shift in minutes at which its temperatures fit the recorder's air temperature best.

    A shift of s pairs each minute t of the day with the recorder's minute t + s, of any day.  A day of a sensor meets
    the recorder's day once, as two arrays; the shifts are tried inside the row.  Days without a defined fit are left out.
    """
    day = F.floor(F.col("minute") / DAY_MINUTES)
    cells = logger_cells(logger_lines(logger)).where("value is not null").groupBy("machine", "sensor", time_bin("Time", MINUTE).alias("minute")).agg(F.avg("value").alias("value"))
    days = cells.groupBy("machine", "sensor", day.alias("day")).agg(F.collect_list(F.struct((F.col("minute") - day * DAY_MINUTES).alias("at"), "value")).alias("own"))
    air = delivered_once(recorder, "air_temp_c").groupBy("machine", time_bin("Timestamp", MINUTE).alias("minute")).agg(F.avg(real_number("air_temp_c")).alias("value")).where("value is not null")
    reached = F.sequence(F.floor((F.col("minute") - most_minutes) / DAY_MINUTES), F.floor((F.col("minute") + most_minutes) / DAY_MINUTES))
    place = (F.col("minute") - F.col("day") * DAY_MINUTES + most_minutes).alias("at")
    air = air.withColumn("day", F.explode(reached)).groupBy("machine", "day").agg(F.collect_list(F.struct(place, "value")).alias("air"))

    def curve(cells: pa.StructScalar, size: int) -> np.ndarray:
        values = np.full(size, np.nan)
        values[cells.values.field("at").to_numpy()] = cells.values.field("value").to_numpy()
        return values

    def fit(batches):
        for batch in batches:
            found = []
            for own, other in zip(batch.column("own"), batch.column("air")):
                fits, pairs = shifted_fits(curve(own, DAY_MINUTES), curve(other, DAY_MINUTES + 2 * most_minutes), least_pairs)
                shift = best_shift(fits)
                unshifted = None if np.isnan(fits[most_minutes]) else fits[most_minutes]
                found.append((None,) * 4 if shift is None else (shift, pairs[shift + most_minutes], fits[shift + most_minutes], unshifted))
            columns = list(zip(*found)) or [()] * 4
            types = pa.int64(), pa.int64(), pa.float64(), pa.float64()
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("machine", "sensor", "day")] + [pa.array(c, t) for c, t in zip(columns, types)],
                                             ["machine", "sensor", "day", "shift_min", "pairs", "fit", "fit_unshifted"])

    fitted = days.join(air, ["machine", "day"]).select("machine", "sensor", "day", "own", "air").mapInArrow(
        fit, "machine string, sensor string, day long, shift_min long, pairs long, fit double, fit_unshifted double")
    return fitted.where("fit is not null").withColumn("day", F.to_date(minute_start(F.col("day") * DAY_MINUTES)))


def run_repeatability_report(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per run and recorder channel: how far its curve lies from the mean curve of the other runs with the same setting.

    Curves hold a mean for each full minute since the run's start.  The others' mean comes from the sum over all runs,
    so runs aren't compared in pairs.  Only to count the repeats that share a minute with a run, the sets of minutes
    that occur are compared, each once however many runs have it.
    """
    rows = delivered_once(t.recorder_readings, *RECORDER_CHANNELS)
    won = containing_run(rows, runs_of(t), payload=SETTING_COLUMNS, bin_seconds=bin_seconds)
    listed = F.coalesce("setting_columns", F.array().cast("array<string>"))
    kinds = sized_broadcast(t.machines.select("machine", listed.alias("setting_columns")).dropDuplicates(["machine"]))
    known = [~F.array_contains("setting_columns", c) | F.col(f"_run.{c}").isNotNull() for c in SETTING_COLUMNS]
    setting = F.to_json(F.struct(*[F.when(F.array_contains("setting_columns", c), F.col(f"_run.{c}")).alias(c) for c in SETTING_COLUMNS]))
    curves = (won.join(kinds, "machine").where(known[0] & known[1] & known[2])
              .groupBy("machine", F.col("_run.run_source_file").alias("run_source_file"), F.col("_run.run_line_no").alias("run_line_no"),
                       setting.alias("setting"), minutes_between("_run.start_time", "Timestamp").alias("minute"))
              .agg(*[F.avg(real_number(c)).alias(c) for c in RECORDER_CHANNELS]))
    values = cut_lineage(curves.unpivot([*RUN_ID, "setting", "minute"], list(RECORDER_CHANNELS), "channel", "value").where("value is not null"))

    alike = Window.partitionBy("machine", "setting", "channel", "minute")
    others = F.count("*").over(alike) - 1
    apart = values.withColumn("others", others).withColumn("total", F.sum("value").over(alike)).where("others > 0")
    apart = apart.withColumn("difference", F.col("value") - (F.col("total") - F.col("value")) / F.col("others"))
    deviations = apart.groupBy(*RUN_ID, "channel").agg(F.count("*").alias("minutes"), F.sqrt(F.avg(F.col("difference") ** 2)).alias("deviation"))

    group = ["machine", "setting", "channel"]
    covered = values.groupBy(*RUN_ID, "setting", "channel").agg(F.array_sort(F.collect_set("minute")).alias("covered"))
    patterns = covered.groupBy(*group, "covered").agg(F.count("*").alias("runs"))
    shared = (patterns.select(*group, "covered").join(patterns.withColumnRenamed("covered", "other"), group).where(F.arrays_overlap("covered", "other"))
              .groupBy(*group, "covered").agg((F.sum("runs") - 1).alias("repeats")))
    counted = covered.join(shared, [*group, "covered"]).select(*RUN_ID, "channel", "repeats")
    return deviations.join(counted, [*RUN_ID, "channel"]).select(*RUN_ID, "channel", "repeats", "minutes", "deviation")


def sensor_correlation_matrix(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per machine and pair of signals: minutes of runs in which both have a value, and their correlation over these.

    Signals are the recorder channels, the infrared mean, the dryness label and every logger sensor.  The pairs of a
    minute are summed up before anything is shuffled.  Flat signals have no correlation.
    """
    named = [F.struct(F.lit(c).alias("name"), real_number(c).alias("value")) for c in (*RECORDER_CHANNELS, "ir_mean", "dryness")]
    sensors = F.transform(F.map_entries("sensor_values"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    present = F.array_sort(F.filter(F.concat(F.array(*named), sensors), lambda s: s["value"].isNotNull()))
    pairs = F.flatten(F.transform("signals", lambda a, i: F.transform(
        F.slice("signals", i + 2, F.size("signals")),
        lambda b: F.struct(a["name"].alias("signal_a"), b["name"].alias("signal_b"), a["value"].alias("x"), b["value"].alias("y")))))
    rows = synchronised_sensor_table(t, bin_seconds).select("machine", present.alias("signals")).select("machine", F.explode(pairs).alias("pair")).select("machine", "pair.*")
    varies = (F.max("x") - F.min("x") >= FLAT) & (F.max("y") - F.min("y") >= FLAT)
    # Not F.corr: it divides by the spread of every pair, also where that is 0, which fails the job in ANSI mode.
    correlation = F.covar_pop("x", "y") / (F.stddev_pop("x") * F.stddev_pop("y"))
    return rows.groupBy("machine", "signal_a", "signal_b").agg(
        F.count("*").alias("minutes"), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
