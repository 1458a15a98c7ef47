"""Recorder readings aligned with the run protocol, and the labelled flagship table.

Every job here reads the recorder table once and joins it against small,
binned run tables (see ``drytrace.operators.intervals``), so the readings are
scanned with column pruning and never shuffled while the run side fits a
size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.operators.intervals import (
    DEFAULT_ASOF_BIN_SECONDS,
    DEFAULT_BIN_SECONDS,
    asof_end_filter,
    asof_run,
    containing_run,
    parse_intervals,
)
from drytrace.operators.lookup import attach_first_match
from drytrace.plans.sheets import attach_dryness, label_lines, latest_sheet_lines
from drytrace.session import sized_broadcast
from drytrace.sources.tables import RECORDER_COLUMNS, SETTING_COLUMNS, Tables, require_columns

IDENTITY = ("machine", "source_file", "line_no", "Timestamp")
RUN_COLUMNS = ("run_source_file", "run_line_no", "start_time", "end_time")
# Recorder columns kept by run-tagged outputs: the recorder's own n_UL is replaced by the run's.
TAGGED_RECORDER_COLUMNS = tuple(c for c in RECORDER_COLUMNS if c != "n_UL")


def runs_of(t: Tables) -> DataFrame:
    """Typed runs of the run protocol with their three setting columns."""
    return parse_intervals(t.run_protocols, SETTING_COLUMNS)


def interval_filter(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Recorder readings inside at least one run of their machine, each kept once."""
    rec = t.recorder_readings.select(*IDENTITY)
    return containing_run(rec, runs_of(t), bin_seconds=bin_seconds).select(*IDENTITY)


def _run_fields(prefix: str = "_run") -> list:
    return [F.col(f"{prefix}.{c}").alias(c) for c in (*RUN_COLUMNS, *SETTING_COLUMNS)]


def interval_tag(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """In-run readings with the identity, bounds and settings of the latest-started containing run."""
    rec = t.recorder_readings.select(*IDENTITY)
    tagged = containing_run(rec, runs_of(t), payload=SETTING_COLUMNS, bin_seconds=bin_seconds)
    return tagged.select(*IDENTITY, *_run_fields())


def asof_join(t: Tables, bin_seconds: int = DEFAULT_ASOF_BIN_SECONDS) -> DataFrame:
    """Every reading with the run that started last at or before it (all null when none)."""
    rec = t.recorder_readings.select(*IDENTITY)
    return asof_run(rec, runs_of(t), payload=SETTING_COLUMNS, bin_seconds=bin_seconds).select(
        *IDENTITY, *_run_fields()
    )


def asof_interval_filter(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Readings at or before the end of their as-of run (the logger-style run test)."""
    rec = t.recorder_readings.select(*IDENTITY)
    return asof_end_filter(rec, runs_of(t), bin_seconds=bin_seconds).select(*IDENTITY)


def recorder_run_readings(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Recorder rows inside a run, their own ``n_UL`` replaced by the winning run's settings."""
    require_columns(t.recorder_readings, RECORDER_COLUMNS, "recorder_readings")
    tagged = containing_run(t.recorder_readings, runs_of(t), payload=SETTING_COLUMNS, bin_seconds=bin_seconds)
    return tagged.select(*TAGGED_RECORDER_COLUMNS, *[F.col(f"_run.{c}").alias(c) for c in SETTING_COLUMNS])


def labelled_recorder_readings(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """The flagship: in-run recorder rows with run settings and the dryness label of that setting."""
    for name in ("machines", "weighing_sheets", "run_protocols", "recorder_readings"):
        getattr(t, name)  # validates every input's columns before any job
    tagged = recorder_run_readings(t, bin_seconds)
    return attach_dryness(tagged, t.weighing_sheets, t.machines).select(
        *TAGGED_RECORDER_COLUMNS, *SETTING_COLUMNS, "dryness"
    )


def _tagged_identity(t: Tables, bin_seconds: int) -> DataFrame:
    rec = t.recorder_readings.select(*IDENTITY)
    tagged = containing_run(rec, runs_of(t), payload=SETTING_COLUMNS, bin_seconds=bin_seconds)
    return tagged.select(*IDENTITY, *[F.col(f"_run.{c}").alias(c) for c in SETTING_COLUMNS])


def lookup_single_key(t: Tables, normalize_keys: bool = True, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """In-run readings of impulse machines labelled by ``t_duration``.

    With ``normalize_keys`` sheet keys such as ``'360 s'`` become 360; without
    it the raw sheet text must equal the decimal text of ``t_duration``.
    """
    impulse = sized_broadcast(t.machines.where(F.col("model") == "impulse").select("machine"))
    rows = _tagged_identity(t, bin_seconds).join(impulse, "machine", "left_semi")
    lines = label_lines(latest_sheet_lines(t.weighing_sheets), t.machines)
    if normalize_keys:
        lines = lines.withColumn("_key", F.col("t_key").cast("string"))
    else:
        lines = lines.withColumn("_key", F.col("t_duration"))
    rows = rows.withColumn("_key", F.col("t_duration").cast("string"))
    out = attach_first_match(rows, lines, ["machine", "_key"], "dryness", "line_no", "dryness")
    return out.select("machine", "source_file", "line_no", "Timestamp", "t_duration", "dryness")


def lookup_composite_key(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """In-run readings of drum machines labelled by the pair ``(T_drying, n_UL)``."""
    drum = sized_broadcast(t.machines.where(F.col("model") == "drum").select("machine"))
    rows = _tagged_identity(t, bin_seconds).join(drum, "machine", "left_semi")
    lines = label_lines(latest_sheet_lines(t.weighing_sheets), t.machines)
    out = attach_first_match(rows, lines, ["machine", "T_drying", "n_UL"], "dryness", "line_no", "dryness")
    return out.select("machine", "source_file", "line_no", "Timestamp", "n_UL", "T_drying", "dryness")


def lookup_auto_key(t: Tables, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """All in-run readings labelled by the key each machine's configured settings give."""
    rows = _tagged_identity(t, bin_seconds)
    return attach_dryness(rows, t.weighing_sheets, t.machines).select(
        "machine", "source_file", "line_no", "Timestamp", *SETTING_COLUMNS, "dryness"
    )
