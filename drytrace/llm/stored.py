"""Intermediate tables kept as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from drytrace.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back: a lost executor then repeats nothing that came before.

    Unlike a checkpoint, the files tell Spark how large the table is.  It joins small ones without a shuffle and reads
    many small files in few tasks.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
