"""Co-partition several tables once for a whole chain of joins and aggregations.

Spark reshuffles for every join whose keys differ from the previous join's. Co-partitioned rows store their partition
id in the `TASK` column, so a join, aggregation or window whose keys include that column needs no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import unit_hash
from ionloom.staging import (
    BYTES_PER_TASK,
    COMPACT_PARQUET_OPTIONS,
    create_local_df,
    get_shuffle_partitions,
    get_size_limit,
    stage,
)

TASK, RANGE = "_task", "_range"
_RUN_ALLOCATION_SCHEMA = {
    "run_id": "string",
    "_first_task": "double",
    "_n_tasks": "double",
}
# Approximate compressed shuffle size of a fragment row with all its measurements.
_BYTES_PER_ROW = 100
# Spark samples rows to pick range boundaries, so each group is weighted with one extra copy per this many rows.
_ROWS_PER_COPY = 16


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Estimate one partition per `BYTES_PER_TASK` of shuffle data, and at least enough to use the session's cores."""
    n_cores = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(
        n_cores,
        math.ceil(n_rows * _BYTES_PER_ROW / get_size_limit(spark, BYTES_PER_TASK)),
    )


@dataclass(frozen=True, eq=False)
class Partitioning:
    """Hash partitioning on the `by` columns into `n_tasks` partitions. If `by` is empty, shuffling is left to Spark.

    With `shares`, each run is allocated a contiguous range of partitions, and rows with equal keys are guaranteed
    to be co-located only within a run.
    """

    by: Sequence[str] = ()
    n_tasks: int = 0
    shares: DataFrame | None = None

    @classmethod
    def by_run(
        cls, df: DataFrame, key: str, weight_col: str | None = None, n_least: int = 1
    ) -> Partitioning:
        """Allocate partitions to each run of a materialized table in proportion to its row count or `weight_col` sum.

        Results computed on these partitions are clustered by run and can be written by run without another shuffle.
        """
        size_expr = F.sum(weight_col) if weight_col else F.count("*")
        run_sizes = dict(
            sorted(
                df.filter("run_id IS NOT NULL")
                .groupBy("run_id")
                .agg(size_expr)
                .collect()
            )
        )
        spark = df.sparkSession
        total_size = sum(run_sizes.values())
        n_partitions = max(n_least, estimate_num_partitions(spark, total_size))
        allocations = [
            n_partitions * run_size / total_size for run_size in run_sizes.values()
        ]
        return cls(
            [key],
            n_partitions,
            create_local_df(
                spark,
                zip(run_sizes, accumulate(allocations, initial=0.0), allocations),
                _RUN_ALLOCATION_SCHEMA,
            ),
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Repartition `df`. If `shares` is set, rows of runs missing from it have no join match and are dropped."""
        if not self.by:
            return df
        key_hash = unit_hash(0, *self.by)
        if self.shares is None:
            allocated, position = df, key_hash * self.n_tasks
        else:
            allocated = df.join(F.broadcast(self.shares), "run_id")
            position = F.col("_first_task") + key_hash * F.col("_n_tasks")
        partition_id = F.least(position.cast("int"), F.lit(self.n_tasks - 1))
        return (
            allocated.withColumn(TASK, partition_id)
            .drop("_first_task", "_n_tasks")
            .repartitionById(self.n_tasks, TASK)
        )

    def keys(self, key_cols: Sequence[str]) -> list[str]:
        """Add `TASK` to `key_cols`, which must include `by`. The leading key drives sorting, so it stays first."""
        return [key_cols[0], TASK, *key_cols[1:]] if self.by else list(key_cols)

    def join(
        self, left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join two DataFrames co-partitioned by `place`, without another shuffle."""
        return left.join(right.hint("merge") if self.by else right, self.keys(on), how)


DEFAULT_PARTITIONING = Partitioning()


@dataclass(frozen=True, eq=False)
class RangePartitioning:
    """Materialized `groups`, split into `n_tasks` ordered ranges, with the partition id in the `RANGE` column.

    Rows tagged with their group's range are joined to it in that partition, so sorting within partitions gives a
    total order. A global sort after the join would shuffle the joined rows, and compute them twice to sample them.
    """

    groups: DataFrame
    n_tasks: int

    @classmethod
    def of(
        cls,
        groups: DataFrame,
        order_by: Sequence[str],
        size_col: str,
        n_partitions: int,
    ) -> RangePartitioning:
        """Split `groups` into ranges with similar row counts, where `size_col` holds each group's row count."""
        # Spark may repartition a join of single-partition inputs, which would break the ordering.
        n_partitions = max(2, n_partitions)
        copy_index = F.explode(
            F.sequence(F.lit(0), F.floor(F.col(size_col) / _ROWS_PER_COPY))
        )
        partitioned = (
            groups.withColumn("_copy", copy_index)
            .drop(size_col)
            .repartitionByRange(n_partitions, *order_by)
        )
        with_range_ids = partitioned.withColumn(RANGE, F.spark_partition_id())
        return cls(
            stage(
                with_range_ids.filter("_copy = 0").drop("_copy"),
                COMPACT_PARQUET_OPTIONS,
            ),
            n_partitions,
        )

    def join(self, df: DataFrame, per_group: DataFrame, on: Sequence[str]) -> DataFrame:
        """Shuffle-hash join two DataFrames that have `RANGE`. Each task holds its `per_group` partition in memory."""
        left, right = (
            side.repartitionById(self.n_tasks, RANGE) for side in (df, per_group)
        )
        return left.join(right.hint("shuffle_hash"), [*on, RANGE]).drop(RANGE)
