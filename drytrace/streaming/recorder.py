"""Recorder lines as a stream: tagging, labelling and per-run counts against static tables.

Tagging is a stream-static join against the binned run table, so it needs no
streaming state and keeps every line however late it arrives (no watermark
drops anything).  Per-run counts are a streaming aggregation whose state lives
in the checkpoint; each micro-batch publishes the runs it changed to an output
table, and readers take the latest published count per run.  Restarting a
query with the same checkpoint resumes where it stopped: file sinks and the
batch-id keyed publication make replays neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drytrace.operators.intervals import DEFAULT_BIN_SECONDS, containing_run, parse_intervals
from drytrace.plans.alignment import IDENTITY, RUN_COLUMNS, TAGGED_RECORDER_COLUMNS
from drytrace.plans.sheets import attach_dryness
from drytrace.sources.tables import SETTING_COLUMNS

RUN_ID = ("machine", "run_source_file", "run_line_no")


def tag_stream(readings: DataFrame, run_protocols: DataFrame, bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Streaming in-run readings with the winning run's identity, bounds and settings."""
    runs = parse_intervals(run_protocols, SETTING_COLUMNS)
    tagged = containing_run(readings.select(*IDENTITY), runs, payload=SETTING_COLUMNS, bin_seconds=bin_seconds)
    return tagged.select(*IDENTITY, *[F.col(f"_run.{c}").alias(c) for c in (*RUN_COLUMNS, *SETTING_COLUMNS)])


def label_stream(readings: DataFrame, run_protocols: DataFrame, weighing_sheets: DataFrame, machines: DataFrame,
                 bin_seconds: int = DEFAULT_BIN_SECONDS) -> DataFrame:
    """Streaming labelled readings: in-run recorder rows with run settings and dryness label."""
    runs = parse_intervals(run_protocols, SETTING_COLUMNS)
    tagged = containing_run(readings, runs, payload=SETTING_COLUMNS, bin_seconds=bin_seconds)
    rows = tagged.select(*TAGGED_RECORDER_COLUMNS, *[F.col(f"_run.{c}").alias(c) for c in SETTING_COLUMNS])
    return attach_dryness(rows, weighing_sheets, machines).select(*TAGGED_RECORDER_COLUMNS, *SETTING_COLUMNS, "dryness")


def append_to_table(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    name: str | None = None) -> StreamingQuery:
    """Start appending ``stream`` to a Parquet table at ``path``, progress kept in ``checkpoint``."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_counts_query(tagged: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-run reading counts in checkpointed state; publish each batch's changed runs to ``path``."""
    counts = tagged.groupBy(*RUN_ID).agg(F.count(F.lit(1)).alias("readings"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_run_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest published count of every run (a replayed batch publishes the same values again)."""
    published = spark.read.parquet(path)
    return published.groupBy(*RUN_ID).agg(F.max_by("readings", "batch_id").alias("readings"))
