"""Fill-down within ordered groups, split into bounded chunks.

Rows of a group (a file, or a machine and sensor) are cut into chunks: by
default runs of ``chunk_lines`` consecutive line numbers, or any caller-given
monotone chunk column such as a day bin.  Inside a chunk the last non-null
value at or above each row comes from a window over that chunk only; the value
carried into a chunk from the rows above comes from a small per-chunk summary.
A single huge group is therefore spread over many tasks instead of being
sorted in one.  The same operator gives a backward as-of join: union both
sides, fill the right side's values down, keep the left rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_CHUNK_LINES = 100_000


def fill_down(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ("source_file",),
              order: Sequence[str] | str = "line_no", chunk: Column | None = None,
              chunk_lines: int = DEFAULT_CHUNK_LINES, above_only: bool = False) -> DataFrame:
    """Replace nulls in ``columns`` by the last non-null value at or above, per ``by`` group.

    ``order`` gives the row order (ascending); ``chunk`` must be a column that
    never decreases along it (default: ``line_no`` divided into runs of
    ``chunk_lines``).  Values never cross into another group, and leading
    nulls stay null.  Each column is filled on its own.  With ``above_only``
    every row gets the last value above it instead, also where it has its own.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    if chunk is None:
        chunk = F.floor(F.col(order_cols[0]) / F.lit(chunk_lines)).cast("long")
    keyed = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*by, "_chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1 if above_only else 0)
    local = keyed
    for c in columns:
        local = local.withColumn(f"_loc_{c}", F.last(c, ignorenulls=True).over(w))

    ordering = F.struct(*order_cols)
    summary = keyed.groupBy(*by, "_chunk").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(f"_last_{c}") for c in columns]
    )
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *by, "_chunk", *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns]
    )
    # The carry table is derived from the data; ``local`` is already partitioned on the
    # join keys by its window, so only the small carry table moves (or AQE broadcasts it).
    joined = local.join(carry, [*by, "_chunk"], "left")
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_loc_{c}"), F.col(f"_carry_{c}")))
    return joined.select(*df.columns)
