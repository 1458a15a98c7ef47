"""Reading the lab's raw CSV folders into the stored table shapes.

Each machine folder holds role folders of CSV files (see ``catalog``).  The
scans read every file of a role as untyped text, keep ``source_file``
(relative ``<machine>/<folder>/<file>``) and the 1-based ``line_no`` (the
header is line 1), and align columns **by each file's own header**, so files
with reordered or extra columns never swap values.  Large files are read by
several tasks, quoted line breaks included (see ``csv_records``).  Blank lines
are skipped and do not count; lines of separators only (``;;``) are kept as
blank rows.

Numbers and times stay text here, exactly as in the stored tables; the jobs
parse them.  ``ISO-8859-1`` stands in for the lab's Windows code page: both
decode the ASCII content and the degree sign identically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drytrace.sources.csv_records import csv_records

LAB_ENCODING = "ISO-8859-1"

# Column names and types of each role's table (after ``machine, source_file, line_no``).
ROLE_COLUMNS: dict[str, dict[str, str]] = {
    "recorder": {"Timestamp": "timestamp_ntz", "received_at": "timestamp_ntz", "drum_speed_rpm": "double",
                 "air_temp_c": "double", "humidity_pct": "double", "motor_current_a": "double",
                 "n_UL": "bigint", "status": "string", "alarm_text": "string"},
    "protocol": {"start_time": "string", "end_time": "string", "n_UL": "bigint", "T_drying": "bigint",
                 "t_duration": "bigint"},
    "logger_protocol": {"start_time": "string", "end_time": "string"},
    "weighings": {"n_UL": "bigint", "T_drying": "bigint", "t_duration": "string", "n_set": "bigint",
                  "m_before": "string", "m_after": "string", "m_diff": "string", "m_diff_mean": "string"},
    "ir": {"sample_number": "bigint", "IR_temp": "string", "IR_mean": "string", "n_UL": "bigint",
           "T_dryness": "bigint", "t_duration_impulse": "bigint", "num_testrun": "bigint"},
}
# The logger's header text varies by device; its four columns are taken by position.
LOGGER_POSITIONS = ("Index", "Time", "Temperature_C", "Serial_Number")


def _with_machine(df: DataFrame) -> DataFrame:
    return df.withColumn("machine", F.split("source_file", "/")[0])


def scan_role(spark: SparkSession, root: str, paths: Sequence[str], role: str, sep: str = ";",
              encoding: str = LAB_ENCODING, others: str | None = None) -> DataFrame:
    """Rows of the given CSV files of one role, in that role's stored table shape.

    ``root`` is the folder holding the machine folders; ``paths`` are files
    under it (for example the readable paths of ``source_catalog``).  ``others`` names a map
    column for the file columns that the stored table doesn't have.
    """
    if role == "logger":
        lines = csv_records(spark, paths, root, sep, encoding)
        cells = [F.get("cells", F.lit(i)).alias(c) for i, c in enumerate(LOGGER_POSITIONS)]
        typed = lines.select("source_file", "line_no", *cells).withColumn("Index", F.trim("Index").cast("bigint"))
        return _with_machine(typed).select("machine", "source_file", "line_no", *LOGGER_POSITIONS)
    kinds = ROLE_COLUMNS[role]
    lines = csv_records(spark, paths, root, sep, encoding, tuple(kinds), others=bool(others))

    def typed(place: int, name: str, kind: str):
        text = F.get("cells", F.lit(place))
        return (text if kind == "string" else F.trim(text).cast(kind)).alias(name)

    columns = [typed(i, name, kind) for i, (name, kind) in enumerate(kinds.items())]
    extra = [F.col("others").alias(others)] if others else []
    return _with_machine(lines).select("machine", "source_file", "line_no", *columns, *extra)


def scan_recorder(spark: SparkSession, root: str, paths: Sequence[str], others: str | None = None) -> DataFrame:
    """Recorder exports: comma-separated UTF-8 with ISO times, aligned by header name.

    Machines differ in their channels; ``others`` names a map column that keeps those without a column of their own.
    """
    return scan_role(spark, root, paths, "recorder", sep=",", encoding="UTF-8", others=others)


def scan_protocol(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Run protocols: ``;``-separated, day-first bounds kept as text."""
    return scan_role(spark, root, paths, "protocol")


def scan_logger(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """USB logger files: ``;``-separated, columns by position, serial kept as text."""
    return scan_role(spark, root, paths, "logger")


def scan_weighing_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Weighing sheets: ``;``-separated, decimal commas kept as text."""
    return scan_role(spark, root, paths, "weighings")


def scan_ir_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Infrared sample sheets: ``;``-separated, temperatures kept as decimal-comma text."""
    return scan_role(spark, root, paths, "ir")


def scan_logger_protocol_files(spark: SparkSession, root: str, paths: Sequence[str]) -> DataFrame:
    """Logger protocols: ``;``-separated bounds kept as text, blank lines kept as blank rows."""
    return scan_role(spark, root, paths, "logger_protocol")
