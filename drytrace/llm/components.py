"""Connected components of a link table, computed by joins without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drytrace.llm.stored import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node`` and ``component``.

    Each pass gives a node the smallest label among its neighbours and then follows that label's own label, so
    long chains halve as they go.  Labels are written to the shared checkpoint folder after every pass, so a lost
    executor repeats one pass at most.  Links with a null end are ignored; an empty table gives an empty result.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null and a <> b")
    both = stored(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = (labels.join(near, "node")
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("via")))
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("onward"))
        stepped = stored(lower.join(onward, "via", "left")
                              .select("node", "old", F.least("via", "onward").alias("component")))
        labels = stepped.select("node", "component")
        if stepped.where("component <> old").isEmpty():
            return labels
