"""Global row positions without funnelling rows through one task.

``orderBy`` range-partitions the rows, so partition i holds keys below those of
partition i+1. Counting rows per partition (one small row per partition) and
prefix-summing those counts gives every partition its starting offset; a row's
position is that offset plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, *order) -> tuple[DataFrame, int]:
    """Add a zero-based ``position`` in ``order``; also return the row count.

    ``order`` must break all ties that matter, because rows equal on every
    ordering column may take either position.
    """
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .persist())
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"),
                                         F.min("_id").alias("_first"))
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(prior), F.lit(0)))
    total = offsets.agg(F.sum("_cnt")).first()[0] or 0
    positioned = ranked.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part") \
        .withColumn("position", F.col("_offset") + F.col("_id") - F.col("_first")) \
        .drop("_part", "_id", "_offset", "_first")
    return positioned, int(total)
