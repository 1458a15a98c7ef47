"""Logger lines as a stream, the serial carried from one micro-batch to the next per file.

Serials appear on a file's first line only, and a file's lines may arrive in several micro-batches.  Each batch stores its
filled lines and, for every file so far, the last serial; the next batch starts from there.  Within a batch lines are filled
down in chunks like stored ones, so a file of any length is spread over many tasks.  A batch that is run again after a
failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drytrace.functions.parsing import LOGGER_TIME_FORMAT, decimal_comma, parse_day_first, sensor_name
from drytrace.operators.fill import fill_down

SERIALS = "source_file string, Serial_Number string"


def fill_logger_query(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Type streaming logger lines and fill their serials down per file across batches; the result grows under ``path``."""
    typed = lines.select(
        "machine", "source_file", F.col("line_no").cast("long").alias("line_no"),
        parse_day_first("Time", LOGGER_TIME_FORMAT).alias("Time"),
        decimal_comma("Temperature_C").alias("Temperature_C"), "Serial_Number",
    )

    def fill(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = spark.read.schema(SERIALS).parquet(f"{path}/serials/batch={number - 1}") if number else spark.createDataFrame([], SERIALS)
        before = before.withColumn("line_no", F.lit(-1).cast("long"))
        own = before.join(batch.select("source_file").distinct(), "source_file", "left_semi")
        filled = fill_down(batch.unionByName(own, allowMissingColumns=True), ["Serial_Number"]).where("line_no >= 0")
        filled.write.mode("overwrite").parquet(f"{path}/lines/batch={number}")
        stored = spark.read.schema(batch.schema).parquet(f"{path}/lines/batch={number}").select("source_file", "Serial_Number", "line_no")
        last = stored.unionByName(before).where("Serial_Number is not null").groupBy("source_file").agg(F.max_by("Serial_Number", "line_no").alias("Serial_Number"))
        last.write.mode("overwrite").parquet(f"{path}/serials/batch={number}")

    writer = typed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fill)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_filled_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines that the stream has filled so far, with their sensor names."""
    return spark.read.parquet(f"{path}/lines").drop("batch").withColumn("sensor", sensor_name("Serial_Number"))
