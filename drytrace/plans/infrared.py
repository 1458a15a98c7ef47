"""Infrared sample sheets: typed lines with block keys, and recomputed block means.

An IR sheet lists surface temperatures in blocks; a block's first line holds
the stored block mean ``IR_mean`` and its key: ``(n_UL, T_dryness)`` on drum
machines, ``(t_duration_impulse, num_testrun)`` on impulse machines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.functions.parsing import decimal_comma
from drytrace.operators.fill import fill_down

IR_KEYS = ("n_UL", "T_dryness", "t_duration_impulse", "num_testrun")
IR_MEAN_TOLERANCE = 0.005


def scan_ir_sheet(ir_samples: DataFrame) -> DataFrame:
    """Typed IR lines; ``block_start`` and the four keys come from the block's first line."""
    typed = ir_samples.select(
        "machine", "source_file", "line_no", "sample_number",
        decimal_comma("IR_temp").alias("IR_temp"), decimal_comma("IR_mean").alias("IR_mean"), *IR_KEYS,
    )
    starts = F.col("IR_mean").isNotNull()
    for k in IR_KEYS:
        starts = starts | F.col(k).isNotNull()
    marked = typed.withColumn("_block", F.when(starts, F.struct(F.col("line_no").alias("start"), *IR_KEYS)))
    filled = fill_down(marked, ["_block"])
    return filled.select(
        "machine", "source_file", "line_no", "sample_number", "IR_temp", "IR_mean",
        F.col("_block.start").alias("block_start"), *[F.col(f"_block.{k}").alias(k) for k in IR_KEYS],
    )


def ir_block_mean(ir_samples: DataFrame, tol: float = IR_MEAN_TOLERANCE) -> DataFrame:
    """Per IR block: its keys, count and mean of non-null temperatures, and the stored mean."""
    lines = scan_ir_sheet(ir_samples).where(F.col("block_start").isNotNull())
    start = F.col("line_no") == F.col("block_start")
    agg = lines.groupBy("machine", "source_file", F.col("block_start").alias("block_line_no"), *IR_KEYS).agg(
        F.count("IR_temp").alias("n"),
        F.avg("IR_temp").alias("mean_ir"),
        F.max(F.when(start, F.col("IR_mean"))).alias("stored_mean"),
    )
    return agg.withColumn("differs", F.abs(F.col("mean_ir") - F.col("stored_mean")) > F.lit(tol)).select(
        "machine", "source_file", "block_line_no", *IR_KEYS, "n", "mean_ir", "stored_mean", "differs"
    )
