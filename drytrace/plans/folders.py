"""From machine folders of raw CSV files to results: labelled recorder readings and sensor charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.functions.parsing import RESULT_TIME_FORMAT, parse_day_first
from drytrace.operators.intervals import containing_run, parse_intervals
from drytrace.plans.logger import logger_lines, logger_run_table, machine_sensors, plot_series
from drytrace.plans.sheets import attach_dryness
from drytrace.session import cut_lineage, sized_broadcast
from drytrace.sources.raw_files import file_lines, file_table, require_roles
from drytrace.sources.sinks import write_wide_csv
from drytrace.sources.tables import SETTING_COLUMNS


def _recorder_channels(files: DataFrame) -> DataFrame:
    """Recorder lines with their time and a map of all channels that any file of the machine has."""
    lines = file_lines(files, "recorder", ",")
    own = F.filter("names", lambda n: n.isNotNull() & ~n.isin("Timestamp", *SETTING_COLUMNS))
    channels = (lines.groupBy("machine", "source_file").agg(F.first("names").alias("names"))
                .select("machine", F.explode(own).alias("name")).groupBy("machine").agg(F.array_sort(F.collect_set("name")).alias("all_names")))
    cell = lambda n: F.get("cells", F.array_position("names", n).cast("int") - 1)
    time = cell(F.lit("Timestamp"))
    return lines.join(sized_broadcast(channels), "machine").select(
        "machine", "source_file", "line_no", parse_day_first(time, RESULT_TIME_FORMAT).alias("Timestamp"),
        F.map_from_arrays("all_names", F.transform("all_names", cell)).alias("channels"))


def folder_labelled_readings(files: DataFrame, path: str) -> DataFrame:
    """Recorder readings inside runs with every channel as text, the run's settings and the dryness label.

    ``files`` has the columns ``path, machine, folder, content``.  Fails before writing when a machine lacks recorder,
    protocol or weighing files, or when a time can't be read.  Also writes one CSV per machine under ``path`` with a
    column per channel, in place of the machine's earlier one.
    """
    require_roles(files, ("recorder", "protocol", "weighings"))
    settings = F.array_intersect("names", F.array(*map(F.lit, SETTING_COLUMNS)))
    machines = (file_lines(files, "protocol").select("machine", F.explode(settings).alias("name"))
                .groupBy("machine").agg(F.array_sort(F.collect_set("name")).alias("setting_columns")))
    runs = parse_intervals(file_table(files, "protocol"), SETTING_COLUMNS)
    tagged = containing_run(_recorder_channels(files), runs, payload=SETTING_COLUMNS)
    tagged = tagged.select("machine", "source_file", "Timestamp", "channels", *[F.col(f"_run.{c}").alias(c) for c in SETTING_COLUMNS])
    labelled = cut_lineage(attach_dryness(tagged, file_table(files, "weighings"), machines).select(
        "machine", "source_file", "Timestamp", "channels", *SETTING_COLUMNS, "dryness"))
    write_wide_csv(labelled, path, "channels", ("Timestamp", "source_file"), (*SETTING_COLUMNS, "dryness"))
    return labelled


def folder_sensor_chart(files: DataFrame, sensors: Sequence[str] | None = None) -> DataFrame:
    """Chart table of chosen logger sensors: rows inside runs numbered without gaps, with sparse time labels.

    Without ``sensors`` each machine shows the two with the lowest serial numbers.  The choice changes only
    ``sensor_values``.  Fails when a machine with logger files lacks protocol files, or no machine has a chosen sensor.
    """
    require_roles(files, ("protocol",), having="logger")
    logger = file_table(files, "logger")
    if sensors is not None:
        known = machine_sensors(logger_lines(logger)).where(F.arrays_overlap("sensors", F.array(*map(F.lit, sensors)).cast("array<string>")))
        if known.isEmpty():
            raise ValueError(f"no machine has any of the sensors {', '.join(sensors)}")
        chosen = F.filter(F.map_keys("sensor_values"), lambda s: s.isin(list(sensors)))
    else:
        serial = lambda s: F.struct(F.element_at(F.split(s, "_"), -1).cast("long").alias("serial"), s.alias("name"))
        chosen = F.slice(F.array_sort(F.transform(F.map_keys("sensor_values"), serial)), 1, 2)["name"]
    series = plot_series(logger_run_table(logger, file_table(files, "protocol")))
    return series.withColumn("_chosen", chosen).select(
        "machine", "x", "Time", F.map_filter("sensor_values", lambda k, _: F.array_contains("_chosen", k)).alias("sensor_values"), "tick_label")
