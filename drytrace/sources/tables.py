"""Loading the stored input tables, with their columns checked before any job runs.

The inputs live as one Parquet dataset per table in a folder
(``<folder>/<table>.parquet``).  ``load`` reads one lazily and validates that
the columns a job needs are present, so a missing column fails while the plan
is built rather than halfway through a cluster job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each job may rely on, per input table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "machines": ("machine", "model", "setting_columns"),
    "run_protocols": ("machine", "source_file", "line_no", "start_time", "end_time", "n_UL", "T_drying", "t_duration"),
    "logger_protocols": ("machine", "source_file", "line_no", "start_time", "end_time"),
    "recorder_readings": (
        "machine", "source_file", "line_no", "Timestamp", "received_at", "drum_speed_rpm",
        "air_temp_c", "humidity_pct", "motor_current_a", "n_UL", "status", "alarm_text",
    ),
    "logger_readings": ("machine", "source_file", "line_no", "Index", "Time", "Temperature_C", "Serial_Number"),
    "weighing_sheets": (
        "machine", "source_file", "line_no", "n_UL", "T_drying", "t_duration", "n_set",
        "m_before", "m_after", "m_diff", "m_diff_mean",
    ),
    "ir_samples": (
        "machine", "source_file", "line_no", "sample_number", "IR_temp", "IR_mean",
        "n_UL", "T_dryness", "t_duration_impulse", "num_testrun",
    ),
    "file_catalog": ("path", "machine", "folder", "length", "modified"),
    "raw_files": ("path", "machine", "folder", "content"),
}

# Recorder columns in their stored order; outputs keep this order.
RECORDER_COLUMNS = (
    "machine", "source_file", "line_no", "Timestamp", "received_at", "drum_speed_rpm",
    "air_temp_c", "humidity_pct", "motor_current_a", "status", "alarm_text", "n_UL",
)
RECORDER_CHANNELS = ("drum_speed_rpm", "air_temp_c", "humidity_pct", "motor_current_a")
SETTING_COLUMNS = ("n_UL", "T_drying", "t_duration")


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str], what: str) -> DataFrame:
    """Raise ``ValueError`` naming the missing columns; return ``df`` unchanged otherwise."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def require_machines(df: DataFrame, machines: DataFrame, what: str) -> DataFrame:
    """Raise ``ValueError`` if a listed machine has no line in ``df``, so no file of that kind; return ``df`` otherwise."""
    lacking = machines.select("machine").join(df.select("machine").distinct(), "machine", "left_anti").first()
    if lacking:
        raise ValueError(f"machine {lacking.machine} has no {what} files")
    return df


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` lazily and check its required columns."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    return require_columns(df, REQUIRED_COLUMNS.get(table, ()), table)


class Tables:
    """Lazy access to the input tables of one folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._cache[name] = require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables with some of them replaced."""
        return Tables(self.spark, self.folder, {**self._cache, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            if self.folder is None:
                raise ValueError(f"no table {name} given")
            self._cache[name] = load(self.spark, self.folder, name)
        return self._cache[name]
