"""Gap-free numbering (0..n-1) of rows per group, without sending a group to one task.

A plain ``row_number()`` over a machine puts every reading of that machine in
one task.  Here rows are dealt out once, by ordered buckets (for readings: hour
bins of the time), and collapsed there into distinct rows with a copy count.
Each bucket is numbered on its own and shifted by the total of the buckets
before it, taken from a small per-bucket count table.  Copies get consecutive
numbers; rows with very many copies are expanded in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


EXPAND_CHUNK = 100_000


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], bucket: Column,
                name: str = "x", with_total: bool = False) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``by`` group in ``order``.

    ``bucket`` must be a column that never decreases along ``order`` within a
    group (for example an hour bin of the time, nulls mapped last).  Rows
    equal in every column take consecutive positions.  With ``with_total`` a
    ``_n`` column gives the group's row count.
    """
    cols = df.columns
    # One exchange on (by, bucket) feeds the copy counts, the in-bucket window and the bucket totals.
    dealt = df.withColumn("_bucket", bucket).repartition(*by, "_bucket")
    clustered = dealt.groupBy(*cols, "_bucket").agg(F.count(F.lit(1)).alias("_copies"))
    totals = clustered.groupBy(*by, "_bucket").agg(F.sum("_copies").alias("_in_bucket"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_in_bucket").over(earlier), F.lit(0)))
    if with_total:
        offsets = offsets.withColumn("_n", F.sum("_in_bucket").over(Window.partitionBy(*by)))
    offsets = offsets.drop("_in_bucket")
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    inside = Window.partitionBy(*by, "_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    within = clustered.withColumn("_before", F.coalesce(F.sum("_copies").over(inside), F.lit(0)))
    # Offsets come from the data itself; ``within`` is already partitioned on the join
    # keys, so only the small offsets table moves (or is broadcast by AQE).
    placed = within.join(offsets, [*by, "_bucket"]).withColumn("_first", F.col("_offset") + F.col("_before"))
    keep = [*cols, "_n"] if with_total else cols
    # Copies are expanded in chunks of EXPAND_CHUNK positions: the collapsed row was sorted
    # as one row, and its expansion streams out chunk by chunk.
    chunks = placed.withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_copies") - 1) / EXPAND_CHUNK).cast("long")))
    )
    expanded = chunks.withColumn(
        "_k",
        F.explode(F.sequence(F.col("_c") * EXPAND_CHUNK,
                             F.least(F.col("_copies"), (F.col("_c") + 1) * EXPAND_CHUNK) - 1)),
    )
    return expanded.select(*keep, (F.col("_first") + F.col("_k")).cast("long").alias(name))
