"""Cumulative sums over a globally ordered table, without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ionloom.staging import stage_lookup_table, stage, estimate_task_count


def assign_range_shards(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows and add the partition id as `shard`. Bounds are sampled, so materialise the result."""
    partitioned = df.repartitionByRange(
        estimate_task_count(df), *order_by
    ).sortWithinPartitions(*order_by)
    return partitioned.withColumn("shard", F.spark_partition_id())


def shard_starts(sharded: DataFrame, size_col: str) -> DataFrame:
    """Return one row per `shard`, with the sum of `size_col` over all preceding shards as `shard_start`."""
    totals = sharded.groupBy("shard").agg(F.sum(size_col).alias("total"))
    return totals.select(
        "shard",
        (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias(
            "shard_start"
        ),
    )


def with_exclusive_cumsum(
    df: DataFrame, size_col: str, output_col: str, *order_by: str
) -> DataFrame:
    """Add `output_col`, the sum of `size_col` over all preceding rows. `order_by` must be a unique sort key."""
    sharded = stage(assign_range_shards(df, *order_by))
    running_window = (
        Window.partitionBy("shard")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_sum = (
        F.col("shard_start") + F.sum(size_col).over(running_window) - F.col(size_col)
    )
    return sharded.join(
        stage_lookup_table(shard_starts(sharded, size_col)), "shard"
    ).select(*df.columns, exclusive_sum.alias(output_col))
