"""Streaming jobs restart from their checkpoints without losing or repeating rows."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from drytrace.plans import alignment, logger
from drytrace.sources.tables import Tables
from drytrace.streaming import logger as logger_stream
from drytrace.streaming import recorder as recorder_stream
from tests.helpers import assert_same, rows_of


def _deliver(df, folder: str, pieces: int, column: str):
    """Write ``df`` as ``pieces`` files split on ``column`` ranges, oldest first."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    width = (hi - lo) / pieces
    for k in range(pieces):
        upper = lo + width * (k + 1)
        part = df.where((F.col(column) > lo + width * k) if k else (F.col(column) <= upper))
        part = part.where(F.col(column) <= upper) if k < pieces - 1 else part.where(F.col(column) > lo + width * k)
        part.coalesce(1).write.mode("append").parquet(folder)
        # The file source takes files oldest first; keep modification times strictly increasing.
        time.sleep(1.05)
        yield k


def test_tagging_stream_restarts_exactly(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    rec = t.recorder_readings.withColumn("_r", F.unix_micros(F.col("received_at").cast("timestamp")))
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    for k in _deliver(rec, src, 4, "_r"):
        if k in (1, 3):
            stream = spark.readStream.schema(rec.schema).option("maxFilesPerTrigger", 1).parquet(src).drop("_r")
            recorder_stream.append_to_table(recorder_stream.tag_stream(stream, t.run_protocols), out, ckpt).awaitTermination()
    assert_same(rows_of(spark.read.parquet(out)), rows_of(alignment.interval_tag(t)), "stream tagging")


def test_run_counts_stream_neither_loses_nor_doubles(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    rec = t.recorder_readings.withColumn("_r", F.unix_micros(F.col("received_at").cast("timestamp")))
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    for k in _deliver(rec, src, 3, "_r"):
        stream = spark.readStream.schema(rec.schema).option("maxFilesPerTrigger", 1).parquet(src).drop("_r")
        recorder_stream.run_counts_query(recorder_stream.tag_stream(stream, t.run_protocols), out, ckpt).awaitTermination()
    got = rows_of(recorder_stream.read_run_counts(spark, out))
    from drytrace.plans import reports
    want = reports.run_reading_stats(t).where("readings > 0").select("machine", "run_source_file", "run_line_no", "readings")
    assert_same(got, rows_of(want), "run counts")


def test_logger_fill_carries_serial_across_batches(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    lines = t.logger_readings
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    for k in _deliver(lines, src, 4, "line_no"):
        if k in (0, 3):
            stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(src)
            logger_stream.fill_logger_query(stream, out, ckpt).awaitTermination()
    assert_same(rows_of(logger_stream.read_filled_lines(spark, out)), rows_of(logger.logger_ingest(lines)), "logger fill")


def test_labelled_stream_equals_batch_labels(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    rec = t.recorder_readings.withColumn("_r", F.unix_micros(F.col("received_at").cast("timestamp")))
    src, out, ckpt = (os.path.join(scratch, n) for n in ("src", "out", "ckpt"))
    for k in _deliver(rec, src, 2, "_r"):
        stream = spark.readStream.schema(rec.schema).option("maxFilesPerTrigger", 1).parquet(src).drop("_r")
        labelled = recorder_stream.label_stream(stream, t.run_protocols, t.weighing_sheets, t.machines)
        recorder_stream.append_to_table(labelled, out, ckpt).awaitTermination()
    assert_same(rows_of(spark.read.parquet(out)), rows_of(alignment.labelled_recorder_readings(t)), "labelled stream")
