"""USB temperature-logger jobs: typed long lines, per-sensor cells, wide run tables, charts.

A logger file holds one device's readings of a day; the device serial is
written on the first line and only sometimes again, so it is filled down per
file before lines get a sensor name (``Sensor_`` plus the integer serial, so
``'00123'`` and ``' 123'`` are one sensor).  A *cell* is one temperature per
machine, time and sensor; repeated lines of a cell (a file exported twice)
keep the first line in ``(source_file, line_no)`` order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.functions.parsing import LOGGER_TIME_FORMAT, TICK_LABEL_FORMAT, decimal_comma, parse_day_first, sensor_name, time_bin
from drytrace.operators.fill import fill_down
from drytrace.operators.intervals import DEFAULT_BIN_SECONDS, asof_end_filter, containing_run, parse_intervals
from drytrace.operators.ordinal import number_rows
from drytrace.session import cut_lineage, sized_broadcast

ON_DUPLICATE = ("first", "error")
DAY_SECONDS = 86_400


def logger_lines(logger: DataFrame) -> DataFrame:
    """Typed logger lines: times, temperatures, the filled serial and the sensor name."""
    typed = logger.select(
        "machine", "source_file", "line_no",
        parse_day_first("Time", LOGGER_TIME_FORMAT).alias("Time"),
        decimal_comma("Temperature_C").alias("Temperature_C"),
        F.col("Serial_Number").alias("_raw_serial"),
        F.col("Serial_Number"),
    )
    filled = fill_down(typed, ["Serial_Number"])
    return filled.withColumn("sensor", sensor_name("Serial_Number"))


def logger_ingest(logger: DataFrame) -> DataFrame:
    """One typed row per logger line with filled serial and sensor name; ``Index`` dropped."""
    return logger_lines(logger).select(
        "machine", "source_file", "line_no", "Time", "Temperature_C", "Serial_Number", "sensor"
    )


def unserialled_lines(logger: DataFrame) -> DataFrame:
    """Per machine, the count of lines left without a serial after filling (they are dropped)."""
    lines = logger_lines(logger)
    return lines.groupBy("machine").agg(F.count(F.when(F.col("sensor").isNull(), F.lit(1))).alias("lines_without_serial"))


def logger_cells(lines: DataFrame, on_duplicate: str = "first") -> DataFrame:
    """``machine, Time, sensor, value``: one temperature per cell, the first line winning.

    With ``on_duplicate='error'`` the job fails when any cell has more than one line.
    """
    if on_duplicate not in ON_DUPLICATE:
        raise ValueError(f"on_duplicate must be one of {ON_DUPLICATE}")
    usable = lines.where(F.col("sensor").isNotNull() & F.col("Time").isNotNull())
    cells = usable.groupBy("machine", "Time", "sensor").agg(
        F.min_by("Temperature_C", F.struct("source_file", "line_no")).alias("value"),
        F.count(F.lit(1)).alias("_lines"),
    )
    if on_duplicate == "error":
        value = F.when(
            F.col("_lines") > 1,
            F.raise_error(F.concat(F.lit("repeated logger cell for sensor "), F.col("sensor"))).cast("double"),
        ).otherwise(F.col("value"))
        cells = cells.withColumn("value", value)
    return cells.drop("_lines")


def machine_sensors(lines: DataFrame) -> DataFrame:
    """``machine, sensors``: every sensor name seen for the machine, in text order."""
    return lines.where(F.col("sensor").isNotNull()).groupBy("machine").agg(
        F.array_sort(F.collect_set("sensor")).alias("sensors")
    )


def sensor_dictionary(lines: DataFrame) -> DataFrame:
    """``machine_sensors``, stored once and broadcast if small: large tables needn't be shuffled by machine to get it."""
    return sized_broadcast(cut_lineage(machine_sensors(lines)))


def _widen(cells: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per (machine, Time): ``sensor_values`` maps every machine sensor to its value or null."""
    wide = cells.groupBy("machine", "Time").agg(
        F.map_from_entries(F.collect_list(F.struct("sensor", "value"))).alias("_m")
    )
    wide = wide.join(sensors, "machine", "left")
    values = F.transform("sensors", lambda s: F.try_element_at(F.col("_m"), s))
    return wide.select("machine", "Time", F.map_from_arrays("sensors", values).alias("sensor_values"))


def pivot_sensors(logger: DataFrame, on_duplicate: str = "first") -> DataFrame:
    """Long logger lines to one row per machine and time with a value per sensor, before any run filter."""
    lines = logger_lines(logger)
    return _widen(logger_cells(lines, on_duplicate), sensor_dictionary(lines))


def in_run_cells(logger: DataFrame, run_protocols: DataFrame, attach: bool = False,
                 bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Cells whose time lies at or before the end of its as-of run (latest start <= Time)."""
    cells = logger_cells(logger_lines(logger))
    return asof_end_filter(cells, parse_intervals(run_protocols), time="Time", bin_seconds=bin_seconds, attach=attach)


def logger_run_table(logger: DataFrame, run_protocols: DataFrame,
                     bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Wide logger table kept only at times inside the latest-started run.

    The run test is per (machine, Time), so cells are filtered before they are
    gathered into rows; the sensor list still comes from all logger lines.
    """
    lines = logger_lines(logger)
    cells = asof_end_filter(logger_cells(lines), parse_intervals(run_protocols), time="Time", bin_seconds=bin_seconds)
    return _widen(cells, sensor_dictionary(lines))


def logger_run_sensor_stats(logger: DataFrame, run_protocols: DataFrame,
                            bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Per run and sensor: count, mean, min and max of the non-null in-run cells."""
    cells = in_run_cells(logger, run_protocols, attach=True, bin_seconds=bin_seconds).where(F.col("value").isNotNull())
    return cells.groupBy(
        "machine", F.col("_run.run_source_file").alias("run_source_file"),
        F.col("_run.run_line_no").alias("run_line_no"), "sensor",
    ).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean_temp"),
        F.min("value").alias("min_temp"), F.max("value").alias("max_temp"),
    )


def approx_sensor_quantiles(logger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per machine and sensor: exact count and approximate 10th, 50th, 90th percentiles.

    ``percentile_approx`` returns values of the data with rank error at most
    ``1/accuracy`` of the count; it merges per-partition sketches, so a hot
    sensor never needs all its values in one place.
    """
    cells = logger_cells(logger_lines(logger)).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return cells.groupBy("machine", "sensor").agg(F.count("value").alias("n"), q.alias("_q")).select(
        "machine", "sensor", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def logger_serial_inventory(logger: DataFrame) -> DataFrame:
    """Per machine and sensor: files, lines, time range and distinct raw serial spellings."""
    lines = logger_lines(logger).where(F.col("sensor").isNotNull())
    return lines.groupBy("machine", "sensor").agg(
        F.countDistinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.min("Time").alias("first_time"),
        F.max("Time").alias("last_time"),
        F.countDistinct("_raw_serial").alias("spellings"),
    )


def logger_protocol_filter(logger: DataFrame, logger_protocols: DataFrame,
                           bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Typed logger lines inside any logger-protocol interval of their machine."""
    typed = logger.select(
        "machine", "source_file", "line_no",
        parse_day_first("Time", LOGGER_TIME_FORMAT).alias("Time"),
        decimal_comma("Temperature_C").alias("Temperature_C"),
    )
    kept = containing_run(typed, parse_intervals(logger_protocols), time="Time", bin_seconds=bin_seconds)
    return kept.select("machine", "source_file", "line_no", "Time", "Temperature_C")


def plot_series(wide: DataFrame, machines: Sequence[str] | None = None, ticks: int = 10) -> DataFrame:
    """Chart table: rows numbered ``x = 0..n-1`` in time order per machine, gaps between runs removed.

    ``tick_label`` (``yyyy-MM-dd HH:mm``) is set on rows where ``x`` is a
    multiple of ``max(n // ticks, 1)``, giving between ``ticks`` and
    ``2 * ticks - 1`` labels; other rows get null.
    """
    if machines is not None:
        wide = wide.where(F.col("machine").isin(list(machines)))
    numbered = number_rows(
        wide.select("machine", "Time"), ["machine"], ["Time"],
        F.coalesce(time_bin("Time", DAY_SECONDS), F.lit(2**62)), with_total=True,
    )
    step = F.greatest(F.floor(F.col("_n") / ticks), F.lit(1))
    labelled = numbered.withColumn(
        "tick_label", F.when(F.col("x") % step == 0, F.date_format("Time", TICK_LABEL_FORMAT))
    )
    return labelled.join(wide, ["machine", "Time"]).select("machine", "x", "Time", "sensor_values", "tick_label")


def latest_cells(lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """``machine, Time, cells``: at each logger time, every sensor's latest non-null cell so far (sensor, Time, value)."""
    wide = _widen(logger_cells(lines).where(F.col("value").isNotNull()), sensors)
    grid = wide.select("machine", "Time", F.explode("sensor_values").alias("sensor", "value"))
    cell = F.when(F.col("value").isNotNull(), F.struct("sensor", "Time", "value"))
    filled = fill_down(grid.select("machine", "sensor", "Time", cell.alias("cell")), ["cell"], by=("machine", "sensor"), order="Time",
                       chunk=time_bin("Time", DAY_SECONDS))
    return filled.groupBy("machine", "Time").agg(F.collect_list("cell").alias("cells"))


def with_latest_cells(readings: DataFrame, lines: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading once, with ``cells``: the latest cell of each of its machine's sensors at or before its time.

    Both sides can be large, so instead of a join the readings and the logger times are unioned and the cells filled
    down per machine in time order, in day chunks; at equal times cells come first.  Readings without a time have none.
    """
    cells = latest_cells(lines, sensors).withColumnRenamed("Time", "_t").withColumn("_kind", F.lit(0))
    rows = readings.withColumn("_t", F.col("Timestamp")).withColumn("_kind", F.lit(1))
    filled = fill_down(rows.unionByName(cells, allowMissingColumns=True), ["cells"], by=("machine",), order=("_t", "_kind"),
                       chunk=F.coalesce(time_bin("_t", DAY_SECONDS), F.lit(-2**62)))
    return filled.where("_kind = 1").select(*readings.columns, F.when(F.col("_t").isNotNull(), F.col("cells")).alias("cells"))


def recorder_logger_asof(readings: DataFrame, logger: DataFrame) -> DataFrame:
    """For each reading and each logger sensor of its machine, the latest cell at or before it.

    ``logger_time`` and ``temperature`` are null when the sensor has no earlier cell.
    """
    lines = logger_lines(logger)
    sensors = sensor_dictionary(lines)
    rows = with_latest_cells(readings.select("machine", "source_file", "line_no", "Timestamp"), lines, sensors)
    one = rows.join(sensors, "machine").select("machine", "source_file", "line_no", "Timestamp", "cells", F.explode("sensors").alias("sensor"))
    cell = F.get(F.filter("cells", lambda c: c["sensor"] == F.col("sensor")), F.lit(0))
    return one.select("machine", "source_file", "line_no", "Timestamp", "sensor", cell["Time"].alias("logger_time"), cell["value"].alias("temperature"))
