"""Session-level helpers: size-checked broadcasts and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension-like side may have before it is broadcast
# (run-bin rows are a few hundred bytes, so this keeps a broadcast near 100 MB).
# Run bins, label tables and per-machine summaries stay far below this; when a
# side is larger the join falls back to a shuffle (sort-merge) join on its keys.
DEFAULT_BROADCAST_ROWS = 500_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` provably holds at most ``max_rows`` rows.

    The check runs a bounded job (``limit(max_rows + 1).count()``) on the small
    side only, so it never touches the large table.  Beyond the bound the
    DataFrame is returned unchanged and Spark plans a shuffle join instead.

    Use it for sides computed from the small inputs (runs, sheets, machines).
    Small tables derived from the large inputs (per-bucket counts, carries)
    are joined without a hint instead: counting them would run the large
    pipeline twice, and adaptive execution already switches such a join to a
    broadcast from the materialised side's actual size.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage, write results or keep streaming state need a folder
    every executor can reach, so on a cluster the setting is required.  Only a
    local session (``local[...]`` master, one machine) without the setting gets
    a fresh folder of its own, recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="drytrace-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one job's output or state."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
