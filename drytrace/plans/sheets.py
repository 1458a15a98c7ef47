"""Weighing-sheet jobs: typed lines, dryness labels, fill-down and consistency checks.

A weighing sheet is a file of blocks of about ten lines, one block per
setting.  The setting key (``n_UL``/``T_drying`` on drum machines,
``t_duration`` such as ``'360 s'`` on impulse machines) and the lab's stored
block mean ``m_diff_mean`` -- the dryness label -- appear on a block's first
line only.  Only a machine's latest sheet file (greatest ``source_file``)
counts for labels; older files are kept for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drytrace.functions.parsing import blank_to_null, decimal_comma, decimal_comma_exact, leading_digits
from drytrace.operators.fill import fill_down
from drytrace.operators.lookup import first_per_key
from drytrace.session import DEFAULT_BROADCAST_ROWS, sized_broadcast

MASS_COLUMNS = ("m_before", "m_after", "m_diff", "m_diff_mean")
# Lines of a label must have all of these filled (plus the machine's key columns).
LABEL_REQUIRED = ("n_set", "m_before", "m_after", "m_diff", "m_diff_mean")
# Default tolerances for stored differences and stored block means.
MASS_TOLERANCE = 0.00005
MEAN_TOLERANCE = 0.00005

KIND_SINGLE = "t_duration"  # impulse machines: one key, t_duration
KIND_PAIR = "n_UL,T_drying"  # drum machines: the pair (T_drying, n_UL)


def latest_sheet_files(sheets: DataFrame) -> DataFrame:
    """``machine, sheet_file``: each machine's greatest weighing-sheet file name."""
    return sheets.groupBy("machine").agg(F.max("source_file").alias("sheet_file"))


def latest_sheet_lines(sheets: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The lines of each machine's latest sheet file; older files give no rows.

    Sheets are lab input (blocks of lines per setting), so this join of two
    small tables is left to Spark's planner; ``max_broadcast_rows`` is kept for
    callers that join the result against large tables.
    """
    latest = latest_sheet_files(sheets)
    return sheets.join(latest, (sheets["machine"] == latest["machine"]) & (sheets["source_file"] == latest["sheet_file"]),
                       "left_semi")


def machine_key_kinds(machines: DataFrame) -> DataFrame:
    """``machine, _kind, _settings``: which lookup key a machine's configured settings give.

    ``t_duration`` if listed, else the pair ``(T_drying, n_UL)`` if both are
    listed, else null (no label can be attached).
    """
    s = F.col("setting_columns")
    kind = F.when(F.array_contains(s, "t_duration"), F.lit(KIND_SINGLE)).when(
        F.array_contains(s, "n_UL") & F.array_contains(s, "T_drying"), F.lit(KIND_PAIR)
    )
    return machines.select("machine", kind.alias("_kind"), s.alias("_settings"))


def _listed(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col("_settings"), name), F.lit(False))


def label_lines(sheet_lines: DataFrame, machines: DataFrame,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Complete lines of the given sheet lines, keyed for lookups.

    A line is complete when none of ``n_set, m_before, m_after, m_diff,
    m_diff_mean`` nor the machine's configured key columns is null or blank.
    Adds typed ``t_key`` (leading digits of the trimmed text), ``dryness``
    (stored ``m_diff_mean``), and the join keys ``_k1, _k2`` of the machine's
    key kind.
    """
    df = sheet_lines.join(machine_key_kinds(machines), "machine", "left")
    complete = F.col("n_set").isNotNull()
    for c in MASS_COLUMNS:
        complete = complete & blank_to_null(c).isNotNull()
    complete = (
        complete
        & (~_listed("n_UL") | F.col("n_UL").isNotNull())
        & (~_listed("T_drying") | F.col("T_drying").isNotNull())
        & (~_listed("t_duration") | blank_to_null("t_duration").isNotNull())
    )
    kept = df.where(complete).withColumn("t_key", leading_digits("t_duration")).withColumn(
        "dryness", decimal_comma("m_diff_mean")
    )
    return with_lookup_keys(kept, "t_key")


def with_lookup_keys(df: DataFrame, t_column: str = "t_duration") -> DataFrame:
    """Add ``_k1, _k2``: ``(t_duration, 0)`` for single-key machines, ``(T_drying, n_UL)`` for pairs."""
    kind = F.col("_kind")
    k1 = F.when(kind == KIND_SINGLE, F.col(t_column)).when(kind == KIND_PAIR, F.col("T_drying"))
    k2 = F.when(kind == KIND_SINGLE, F.lit(0).cast("long")).when(kind == KIND_PAIR, F.col("n_UL"))
    return df.withColumn("_k1", k1.cast("long")).withColumn("_k2", k2.cast("long"))


def dryness_labels(sheets: DataFrame, machines: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``machine, _k1, _k2, dryness``: per machine and key, the label of the first complete line."""
    lines = label_lines(latest_sheet_lines(sheets, max_broadcast_rows), machines, max_broadcast_rows)
    return first_per_key(lines, ["machine", "_k1", "_k2"], "dryness", "line_no", "dryness")


def attach_dryness(readings: DataFrame, sheets: DataFrame, machines: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``dryness`` to run-tagged readings by their machine's key; every row stays, once.

    No match, a null key, a machine without a key kind or an unknown machine
    gives null.  Both lookup tables are per machine and setting, so they are
    broadcast after a size check and the readings are never shuffled.
    """
    kinds = sized_broadcast(machine_key_kinds(machines).drop("_settings"), max_broadcast_rows)
    labels = sized_broadcast(dryness_labels(sheets, machines, max_broadcast_rows), max_broadcast_rows)
    keyed = with_lookup_keys(readings.join(kinds, "machine", "left"))
    return keyed.join(labels, ["machine", "_k1", "_k2"], "left").drop("_k1", "_k2", "_kind")


def scan_weighings(sheets: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Typed lines of each machine's latest sheet: masses as doubles, ``t_duration`` raw text."""
    lines = latest_sheet_lines(sheets, max_broadcast_rows)
    return lines.select(
        "machine", "source_file", "line_no", "n_UL", "T_drying", "t_duration", "n_set",
        *[decimal_comma(c).alias(c) for c in MASS_COLUMNS],
    )


def dryness_label_table(sheets: DataFrame, machines: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per complete line of the latest sheet: its keys and the stored label."""
    lines = label_lines(latest_sheet_lines(sheets, max_broadcast_rows), machines, max_broadcast_rows)
    return lines.select(
        "machine", "source_file", "line_no",
        F.when(_listed("n_UL"), F.col("n_UL")).alias("n_UL"),
        F.when(_listed("T_drying"), F.col("T_drying")).alias("T_drying"),
        F.when(_listed("t_duration"), F.col("t_key")).alias("t_duration"),
        F.col("dryness").alias("m_diff_mean"),
    )


def forward_fill_sheet(sheets: DataFrame) -> DataFrame:
    """Every line with its block's key and label cells filled down within its file."""
    df = sheets.select(
        "machine", "source_file", "line_no", "n_UL", "T_drying",
        blank_to_null("t_duration").alias("_t"), blank_to_null("m_diff_mean").alias("_m"),
        F.col("t_duration").alias("_t_raw"), F.col("m_diff_mean").alias("_m_raw"),
    )
    # Keep the raw (untrimmed) text of the line that supplies each value.
    df = df.withColumn("_t", F.when(F.col("_t").isNotNull(), F.col("_t_raw"))).withColumn(
        "_m", F.when(F.col("_m").isNotNull(), F.col("_m_raw"))
    ).drop("_t_raw", "_m_raw")
    filled = fill_down(df, ["n_UL", "T_drying", "_t", "_m"])
    return filled.select(
        "machine", "source_file", "line_no", "n_UL", "T_drying",
        F.col("_t").alias("t_duration"), F.col("_m").alias("m_diff_mean"),
    )


def mass_difference(sheets: DataFrame, tol: float = MASS_TOLERANCE) -> DataFrame:
    """Each line's recomputed ``m_after - m_before`` beside the stored ``m_diff``, all files."""
    computed = (decimal_comma_exact("m_after") - decimal_comma_exact("m_before")).cast("decimal(18,6)")
    stored = decimal_comma_exact("m_diff")
    return sheets.select(
        "machine", "source_file", "line_no",
        computed.alias("computed"), stored.alias("stored"),
        (F.abs(computed - stored) > F.lit(tol).cast("decimal(18,6)")).alias("mismatch"),
    )


def _placeholder(c_before: Column, c_after: Column, c_diff: Column) -> Column:
    return (c_before == 0) & (c_after == 0) & (c_diff == 0)


def sheet_blocks(sheets: DataFrame) -> DataFrame:
    """Sheet lines with ``block_line_no``: the line of the block start at or above, per file.

    A block starts at a line with a non-blank ``n_UL``, ``T_drying`` or
    ``t_duration`` and runs to the next start; lines above the first start
    belong to no block (null).
    """
    starts = F.col("n_UL").isNotNull() | F.col("T_drying").isNotNull() | blank_to_null("t_duration").isNotNull()
    marked = sheets.withColumn("block_line_no", F.when(starts, F.col("line_no")))
    return fill_down(marked, ["block_line_no"])


def dryness_block_mean(sheets: DataFrame, tol: float = MEAN_TOLERANCE) -> DataFrame:
    """Per block (all files): recomputed mean of stored ``m_diff``, skipping placeholder lines."""
    blocks = sheet_blocks(sheets).where(F.col("block_line_no").isNotNull())
    before, after, diff = (decimal_comma(c) for c in ("m_before", "m_after", "m_diff"))
    counted = diff.isNotNull() & ~F.coalesce(_placeholder(before, after, diff), F.lit(False))
    is_start = F.col("line_no") == F.col("block_line_no")
    agg = blocks.groupBy("machine", "source_file", "block_line_no").agg(
        F.max(F.when(is_start, F.col("n_UL"))).alias("n_UL"),
        F.max(F.when(is_start, F.col("T_drying"))).alias("T_drying"),
        F.max(F.when(is_start, leading_digits("t_duration"))).alias("t_duration"),
        F.count(F.when(counted, F.lit(1))).alias("n_lines"),
        F.avg(F.when(counted, diff)).alias("mean_m_diff"),
        F.max(F.when(is_start, decimal_comma("m_diff_mean"))).alias("stored_mean"),
    )
    return agg.withColumn("differs", F.abs(F.col("mean_m_diff") - F.col("stored_mean")) > F.lit(tol)).select(
        "machine", "source_file", "block_line_no", "n_UL", "T_drying", "t_duration", "n_lines",
        "mean_m_diff", "stored_mean", "differs",
    )


def sheet_consistency_report(sheets: DataFrame, machines: DataFrame,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per machine, defect counts of the sheet file that its labels come from."""
    latest = latest_sheet_lines(sheets, max_broadcast_rows)
    md = mass_difference(latest)
    before, after, diff = (decimal_comma(c) for c in ("m_before", "m_after", "m_diff"))
    line_stats = latest.join(md.select("source_file", "line_no", "mismatch"), ["source_file", "line_no"]).groupBy(
        "machine", F.col("source_file").alias("sheet_file")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("mismatch"), F.lit(1))).alias("diff_mismatches"),
        F.count(F.when(F.coalesce(_placeholder(before, after, diff), F.lit(False)), F.lit(1))).alias(
            "placeholder_lines"
        ),
    )
    blocks = dryness_block_mean(latest)
    kinds = sized_broadcast(machine_key_kinds(machines), max_broadcast_rows)
    first_lines = latest.join(kinds, "machine", "left").select(
        "source_file", F.col("line_no").alias("block_line_no"),
        (
            F.col("n_set").isNull()
            | F.exists(F.array(*[blank_to_null(c) for c in MASS_COLUMNS]), lambda v: v.isNull())
            | (_listed("n_UL") & F.col("n_UL").isNull())
            | (_listed("T_drying") & F.col("T_drying").isNull())
            | (_listed("t_duration") & blank_to_null("t_duration").isNull())
        ).alias("_dropped"),
        "_kind",
    )
    b = blocks.join(first_lines, ["source_file", "block_line_no"], "left")
    key = F.struct(
        F.when(F.col("_kind") == KIND_SINGLE, F.col("t_duration")),
        F.when(F.col("_kind") != KIND_SINGLE, F.col("T_drying")),
        F.when(F.col("_kind") != KIND_SINGLE, F.col("n_UL")),
    )
    w = Window.partitionBy("machine", "source_file", key).orderBy("block_line_no")
    b = b.withColumn("_repeat", F.row_number().over(w) > 1)
    block_stats = b.groupBy("machine").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count(F.when(F.col("differs"), F.lit(1))).alias("mean_mismatches"),
        F.count(F.when(F.col("_dropped"), F.lit(1))).alias("dropped_blocks"),
        F.count(F.when(F.col("_repeat"), F.lit(1))).alias("repeated_keys"),
    )
    out = line_stats.join(block_stats, "machine", "left")
    return out.select(
        "machine", "sheet_file", "lines", "diff_mismatches",
        F.coalesce("blocks", F.lit(0)).cast("long").alias("blocks"),
        F.coalesce("mean_mismatches", F.lit(0)).cast("long").alias("mean_mismatches"),
        "placeholder_lines",
        F.coalesce("dropped_blocks", F.lit(0)).cast("long").alias("dropped_blocks"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
    )


def sheet_version_diff(sheets: DataFrame, machines: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Labels of superseded sheet files beside the latest file's label for the same key."""
    lines = label_lines(sheets, machines, max_broadcast_rows)
    per_file = first_per_key(
        lines.withColumn("_speed", F.when(_listed("n_UL"), F.col("n_UL")))
        .withColumn("_heat", F.when(_listed("T_drying"), F.col("T_drying")))
        .withColumn("_impulse", F.when(_listed("t_duration"), F.col("t_key"))),
        ["machine", "source_file", "_k1", "_k2"], F.struct("_speed", "_heat", "_impulse", "dryness"), "line_no", "_v",
    )
    latest = sized_broadcast(latest_sheet_files(sheets), max_broadcast_rows)
    tagged = per_file.join(latest, "machine")
    old = tagged.where(F.col("source_file") < F.col("sheet_file")).alias("o")
    new = tagged.where(F.col("source_file") == F.col("sheet_file")).alias("n")
    joined = old.join(
        new,
        (F.col("o.machine") == F.col("n.machine")) & (F.col("o._k1") == F.col("n._k1"))
        & (F.col("o._k2") == F.col("n._k2")),
        "left",
    )
    return joined.select(
        F.col("o.machine").alias("machine"),
        F.col("o.source_file").alias("old_file"),
        F.col("o._v._speed").alias("n_UL"),
        F.col("o._v._heat").alias("T_drying"),
        F.col("o._v._impulse").alias("t_duration"),
        F.col("o._v.dryness").alias("old_label"),
        F.col("n._v.dryness").alias("latest_label"),
        (F.col("n._v.dryness") - F.col("o._v.dryness")).alias("delta"),
    )
