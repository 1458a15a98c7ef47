"""First-match lookups: attach a value from a small table by equal keys.

The lab sheets hold one label per setting, but a key may repeat; the first
line (smallest order value) wins.  The winner is picked once per key on the
small side with ``min_by`` and then joined to the large side, instead of
searching the sheet for every reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drytrace.session import DEFAULT_BROADCAST_ROWS, sized_broadcast


def first_per_key(table: DataFrame, keys: Sequence[str], value: Column | str, order_by: Column | str,
                  alias: str) -> DataFrame:
    """One row per key with non-null key columns: ``value`` of the row with the smallest ``order_by``."""
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order_by) if isinstance(order_by, str) else order_by
    return table.where(non_null).groupBy(*keys).agg(F.min_by(v, o).alias(alias))


def attach_first_match(df: DataFrame, table: DataFrame, keys: Sequence[str], value: Column | str,
                       order_by: Column | str, alias: str,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left-join ``alias`` from the first matching ``table`` row; every ``df`` row stays, once.

    Null keys never match (plain equality), so their rows get a null value.
    """
    firsts = sized_broadcast(first_per_key(table, keys, value, order_by, alias), max_broadcast_rows)
    return df.join(firsts, list(keys), "left")
