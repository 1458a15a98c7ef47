"""Written outputs: per-machine result files, their strict read-back, refreshes and incremental merges.

Refreshes and merges write result folders with a manifest (``drytrace.sources.releases``): they replace what they
cover in one step, also by nothing, and leave the rest as it was.  A job that fails midway can simply be run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drytrace.operators.intervals import DEFAULT_BIN_SECONDS
from drytrace.plans.alignment import labelled_recorder_readings, recorder_run_readings
from drytrace.plans.logger import logger_ingest, logger_run_table, plot_series, unserialled_lines
from drytrace.plans.reports import recorder_ingest
from drytrace.session import cut_lineage, sized_broadcast
from drytrace.sources.releases import publish, published, valid_runs
from drytrace.sources.sinks import read_machine_csv, read_wide_csv, write_machine_csv, write_machine_table, write_wide_csv
from drytrace.sources.tables import REQUIRED_COLUMNS, Tables, require_columns

OUTPUTS = ("recorder_runs", "logger_runs", "labelled")


def _without(schema: StructType, name: str) -> StructType:
    return StructType([f for f in schema.fields if f.name != name] + [f for f in schema.fields if f.name == name])


def result_csv_roundtrip(t: Tables, path: str, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Write the labelled readings as per-machine CSV folders under ``path`` and read them back.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` (fractions of a second are
    dropped); the read-back uses the same schema and fails on any malformed line.
    """
    labelled = labelled_recorder_readings(t, bin_seconds)
    write_machine_csv(labelled, path)
    # Partition columns come last when a partitioned folder is read with a schema.
    back = read_machine_csv(t.spark, path, _without(labelled.schema, "machine"))
    return back.select(*labelled.columns)


def _listed_machines(t: Tables, machines: Sequence[str] | None) -> DataFrame:
    listed = t.machines.select("machine")
    if machines is not None:
        listed = listed.where(F.col("machine").isin(list(machines)))
    return sized_broadcast(listed)


def machine_outputs_refresh(t: Tables, out_root: str, machines: Sequence[str] | None = None,
                            bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Rebuild the recorder, logger and labelled outputs of the listed machines (default: all).

    Each output is a result folder (see ``drytrace.sources.releases``) in which
    only the listed machines' parts are replaced, by nothing if a machine has
    no rows any more.  Recorder and labelled files are gzip-compressed CSV, since
    those of earlier runs stay.  All inputs are checked before anything is written.  The
    count of logger lines left without a serial is stored beside them
    (``logger_unserialled``).  Returns one row per listed machine and output
    with the row count now stored for it.
    """
    for name in ("machines", "run_protocols", "recorder_readings", "logger_readings", "weighing_sheets"):
        require_columns(getattr(t, name), REQUIRED_COLUMNS[name], name)
    listed = _listed_machines(t, machines)
    root = out_root.rstrip("/")
    order = ("Timestamp", "source_file", "line_no")
    own = t.replaced(**{name: getattr(t, name).join(listed, "machine", "left_semi") for name in ("recorder_readings", "logger_readings")})
    labelled = cut_lineage(labelled_recorder_readings(own, bin_seconds))
    wide = logger_run_table(own.logger_readings, t.run_protocols, bin_seconds)
    publish(f"{root}/recorder_runs", listed, lambda path: write_machine_csv(labelled.drop("dryness"), path, sort_by=order, compression="gzip"))
    publish(f"{root}/labelled", listed, lambda path: write_machine_csv(labelled, path, sort_by=order, compression="gzip"))
    publish(f"{root}/logger_runs", listed, lambda path: write_wide_csv(wide, path))
    # Logger lines that stay without a serial after filling cannot be placed in the wide table.
    unserialled = listed.join(unserialled_lines(own.logger_readings), "machine", "left").fillna(0)
    write_machine_table(unserialled, f"{root}/logger_unserialled")
    return output_counts(t, root, listed)


def output_counts(t: Tables, root: str, listed: DataFrame) -> DataFrame:
    """Rows stored per listed machine and output under ``root`` (0 when a machine has none)."""
    spark = t.spark
    schemas = {"recorder_runs": recorder_run_readings(t).schema, "labelled": labelled_recorder_readings(t).schema}

    def rows_of(name: str) -> DataFrame:
        if name in schemas:
            return published(f"{root}/{name}", "machine", lambda path: read_machine_csv(spark, path, _without(schemas[name], "machine").add("run", "string")))
        return published(f"{root}/{name}", "machine", lambda path: read_wide_csv(spark, path, folders=("run",)))

    counts = [rows_of(name).groupBy("machine").agg(F.count("*").alias("rows")).withColumn("output", F.lit(name)) for name in OUTPUTS]
    grid = listed.select("machine", F.explode(F.array(*[F.lit(o) for o in OUTPUTS])).alias("output"))
    out = grid.join(reduce(DataFrame.unionByName, counts), ["machine", "output"], "left")
    return out.select("machine", "output", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def merge_labelled_files(t: Tables, table_path: str, changed_files: DataFrame,
                         bin_seconds: int = DEFAULT_BIN_SECONDS) -> None:
    """Recompute the labelled rows of the given recorder files and replace them in the table.

    The table at ``table_path`` is a result folder by ``source_file`` (see
    ``drytrace.sources.releases``): only parts of ``changed_files`` (a
    one-column ``source_file`` frame) are replaced, by nothing where a file
    has no labelled rows now.  Readings of other files aren't tagged at all.
    Running the merge again gives the same table.
    """
    # Listed once: Spark takes a list derived from the readings for as large as they are and would shuffle them to join it.
    changed = sized_broadcast(cut_lineage(changed_files.distinct()))
    readings = t.recorder_readings.join(changed, "source_file", "left_semi").select(*t.recorder_readings.columns)
    labelled = labelled_recorder_readings(t.replaced(recorder_readings=readings), bin_seconds)
    publish(table_path, changed, lambda path: labelled.write.partitionBy("source_file").parquet(path))


def changed_recorder_files(t: Tables, table_path: str | None, cutoff) -> DataFrame:
    """Recorder files to recompute: catalogued as modified after ``cutoff``, or not catalogued at all.

    With ``table_path`` also the files that the table covers but that no longer
    have readings, so the merge takes their rows out.
    """
    files = t.recorder_readings.select("source_file").distinct()
    catalog = t.file_catalog.select(F.col("path").alias("source_file"), "modified")
    joined = files.join(catalog, "source_file", "left")
    changed = joined.where(F.col("modified").isNull() | (F.col("modified") > F.lit(cutoff).cast("timestamp_ntz"))).select("source_file")
    if table_path is None:
        return changed
    return changed.unionByName(valid_runs(t.spark, table_path, "source_file").select("source_file").join(files, "source_file", "left_anti"))


def read_labelled_table(t: Tables, table_path: str) -> DataFrame:
    """The merged labelled table in the labelled readings' column order."""
    schema = labelled_recorder_readings(t).schema
    rows = published(table_path, "source_file", lambda path: t.spark.read.schema(_without(schema, "source_file").add("run", "string")).parquet(path))
    return rows.select(*schema.names)


def logger_plot_series(t: Tables, path: str, machines: Sequence[str] | None = None,
                       bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Chart table of the wide logger output: written per machine, read back strictly, numbered gap-free."""
    wide = logger_run_table(t.logger_readings, t.run_protocols, bin_seconds)
    if machines is not None:
        wide = wide.where(F.col("machine").isin(list(machines)))
    write_wide_csv(wide, path)
    return plot_series(read_wide_csv(t.spark, path))


def write_ingest_tables(t: Tables, root: str) -> None:
    """Store the typed long tables: recorder lines with their time position and logger lines.

    Both are Parquet partitioned by machine under ``root`` (``recorder``,
    ``logger``); rewriting replaces only the machines present in the data.
    """
    base = root.rstrip("/")
    write_machine_table(recorder_ingest(t), f"{base}/recorder")
    write_machine_table(logger_ingest(t.logger_readings), f"{base}/logger")
