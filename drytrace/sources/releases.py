"""Result folders whose parts are replaced in one step, also by nothing.

A part is what a result holds for one key, such as a machine.  Every run writes its files into a folder of its own and
then adds one file to the manifest, which names the run for each key that it covered.  Readers take each key's latest
run.  So a key whose rows are gone has none from then on, other keys stay as they are, and a run that fails before its
manifest file appears changes nothing.  One run at a time may write to a result folder.

Layout: ``<path>/data/run=<run>/<key>=<value>/...`` and ``<path>/manifest``.  Files of earlier runs stay until someone
cleans up; nothing here removes any.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drytrace.session import sized_broadcast


def publish(path: str, keys: DataFrame, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder and make it the valid one for all ``keys`` (one column), with or without rows there."""
    run = f"r{uuid.uuid4().hex[:12]}"
    write(f"{path}/data/run={run}")
    covered = keys.distinct().select("*", F.lit(run).alias("run"), F.lit(time.time_ns()).alias("at"))
    covered.coalesce(1).write.mode("append").parquet(f"{path}/manifest")


def valid_runs(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``key, run``: the run whose files count, for every key that was ever covered."""
    return spark.read.parquet(f"{path}/manifest").groupBy(key).agg(F.max_by("run", "at").alias("run"))


def published(path: str, key: str, read: Callable[[str], DataFrame]) -> DataFrame:
    """The valid rows of a result folder; ``read`` reads its data and must give the columns ``run`` and ``key``.

    Both are folder names, so Spark opens the valid files only.
    """
    rows = read(f"{path}/data")
    return rows.join(sized_broadcast(valid_runs(rows.sparkSession, path, key)), [key, "run"], "left_semi").drop("run")
