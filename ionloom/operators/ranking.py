"""Exact cumulative aggregates ordered by score, for groups of any size.

Q-values, ROC curves and medians all need a cumulative aggregate over a group sorted by score. A plain
window function would use one task per group, and a single run can hold a third of an experiment. Large
groups are therefore range-partitioned by score into slices. The window is evaluated within each slice,
then combined with a small table of per-slice aggregates to get the result for the whole group.

Split points are chosen by sampling. They affect only the partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ionloom.staging import (
    COMPACT_PARQUET_OPTIONS,
    ROWS_PER_TASK,
    stage_lookup_table,
    get_size_limit,
    stage,
)

# Past this limit the slice size increases instead of the slice count. This bounds every broadcast in this
# module: there are at most about MAX_SPLIT_POINTS split points, and at most four slices per split point.
MAX_SPLIT_POINTS = 100_000
SAMPLES_PER_SLICE = 40

_CUTS = "_cuts"
_IS_CUT = "_is_cut"
_SLICE = "_slice"
_SALT = "_salt"

ColumnMap = Mapping[str, Column]


@dataclass(frozen=True)
class Ranking:
    """Rows ordered by `score` within the groups defined by `by`. Group keys must not be null.

    Slices are numbered in ascending score order. An even slice covers the range between two split
    points. An odd slice is a *tie slice*: it holds the rows equal to one split point, or (slice -1)
    the rows with a null score. A score that is too frequent for one task always becomes a split
    point. Tied rows need no ordering, so they are salted across many tasks.
    """

    rows: DataFrame
    by: tuple[str, ...]
    score: str
    is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], score_col: str, n_rows: int | None = None
    ) -> Ranking:
        """Build a ranking. `df` is scanned several times, so pass a staged table or a projection of one."""
        splits = _find_split_points(
            df, by, score_col, df.count() if n_rows is None else n_rows
        )
        if splits is None:
            return cls(df, tuple(by), score_col, is_sliced=False)
        return cls(
            _assign_slices(df, by, score_col, *splits),
            tuple(by),
            score_col,
            is_sliced=True,
        )

    def result(self) -> DataFrame:
        return self.rows.drop(_IS_CUT, _SLICE, _SALT)

    def accumulate(
        self,
        *,
        sum_above: ColumnMap | None = None,
        min_below: ColumnMap | None = None,
        total: ColumnMap | None = None,
    ) -> Ranking:
        """Add cumulative and total aggregate columns, computed per group.

        `sum_above` sums over rows with a greater or equal score, `min_below` takes the minimum over rows
        with a lower or equal score, and `total` sums over the whole group. Summed values must not be null.
        Rows with a null score are excluded from the aggregates and get null results.
        """
        has_score = F.col(self.score).isNotNull()
        sum_cols, min_cols, total_cols = (
            list(columns or {}) for columns in (sum_above, min_below, total)
        )
        values = {**(sum_above or {}), **(min_below or {}), **(total or {})}
        df = self.rows.withColumns(
            {name: F.when(has_score, value) for name, value in values.items()}
        )

        window = self._task_window()
        accumulated = df.withColumns(
            {
                name: F.sum(name).over(window.orderBy(F.desc(self.score)))
                for name in sum_cols
            }
            | {name: F.min(name).over(window.orderBy(self.score)) for name in min_cols}
            | {name: F.sum(name).over(window) for name in total_cols}
        )
        if self.is_sliced:
            accumulated = self._carry_across_cuts(
                df, accumulated, sum_cols, min_cols, total_cols
            )
        return replace(
            self,
            rows=accumulated.withColumns(
                {name: F.when(has_score, F.col(name)) for name in values}
            ),
        )

    def staged_min_below(
        self, output_col: str, value: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Stage and return `columns` plus a single `min_below` aggregate (see `accumulate`).

        `columns` must include the group keys and the score. Per-slice minima are read from the staged
        table to avoid a second shuffle.
        """
        has_score = F.col(self.score).isNotNull()
        running_min = F.min(F.when(has_score, value)).over(
            self._task_window().orderBy(self.score)
        )
        slice_cols = [_IS_CUT, _SLICE] if self.is_sliced else []
        df = stage(
            self.rows.select(*columns, *slice_cols, running_min.alias(output_col)),
            COMPACT_PARQUET_OPTIONS,
        )
        if self.is_sliced:
            df = self._carry_across_cuts(df, df, [], [output_col], [])
        return df.select(
            *columns, F.when(has_score, F.col(output_col)).alias(output_col)
        )

    def _task_window(self) -> WindowSpec:
        if self.is_sliced:
            return Window.partitionBy(_SLICE, _SALT, _IS_CUT, *self.by)
        return group_window(self.by, self.score)

    def _carry_across_cuts(
        self,
        df: DataFrame,
        accumulated: DataFrame,
        sum_cols: list[str],
        min_cols: list[str],
        total_cols: list[str],
    ) -> DataFrame:
        """Merge each slice's partial aggregates with those of the other slices in its group."""
        aggs = [
            *(F.sum(name).alias(name) for name in sum_cols + total_cols),
            *(F.min(name).alias(name) for name in min_cols),
        ]
        slices = df.filter(_IS_CUT).groupBy(*self.by, _SLICE).agg(*aggs)
        window = Window.partitionBy(*self.by, F.col(_SLICE) < 0)

        def aggregate_preceding(agg: Column, order: Column) -> Column:
            """Aggregate over the preceding slices. A tie slice includes itself, as no single task sees all its rows."""
            preceding = window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            return F.when(_is_tie_slice(), agg.over(window.orderBy(order))).otherwise(
                agg.over(preceding)
            )

        carry_struct = F.struct(
            *(
                aggregate_preceding(F.sum(name), F.desc(_SLICE)).alias(name)
                for name in sum_cols
            ),
            *(
                aggregate_preceding(F.min(name), F.asc(_SLICE)).alias(name)
                for name in min_cols
            ),
            *(F.sum(name).over(window).alias(name) for name in total_cols),
        )
        slices = slices.select(*self.by, _SLICE, carry_struct.alias("_carried"))
        carry = F.col("_carried")
        merged = (
            {
                name: F.zeroifnull(carry[name])
                + F.when(_is_tie_slice(), 0).otherwise(F.col(name))
                for name in sum_cols
            }
            | {name: F.least(carry[name], F.col(name)) for name in min_cols}
            | {name: F.coalesce(carry[name], F.col(name)) for name in total_cols}
        )
        return (
            accumulated.join(F.broadcast(slices), [*self.by, _SLICE], "left")
            .withColumns(merged)
            .drop("_carried")
        )


def group_window(by: Sequence[str], score_col: str) -> WindowSpec:
    """Return a per-group window, for small tables only. Without keys, all rows with a non-null score form one group."""
    return Window.partitionBy(*(by or [F.isnull(score_col)]))


def join_group_values(
    df: DataFrame, group_values: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left join `group_values`, which has at most one row per group. Unmatched groups get nulls."""
    if by:
        return df.join(group_values, list(by), "left")
    return df.withColumns(
        {name: group_values.select(name).scalar() for name in group_values.columns}
    )


def _is_tie_slice() -> Column:
    return F.col(_SLICE) % 2 != 0


def _find_split_points(
    df: DataFrame, by: Sequence[str], score_col: str, n_rows: int
) -> tuple[DataFrame, int] | None:
    """Return the sorted split points of each group too large for one task, and their maximum count per group."""
    spark = df.sparkSession
    rows_per_slice = max(
        get_size_limit(spark, ROWS_PER_TASK), math.ceil(n_rows / MAX_SPLIT_POINTS)
    )
    if n_rows <= rows_per_slice:
        return None
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample = df.select(*by, score_col).sample(stride / rows_per_slice, seed=0)
    row_number = F.row_number().over(group_window(by, score_col).orderBy(score_col))
    boundaries = sample.withColumn("_place", row_number).filter(
        F.col("_place") % stride == 0
    )
    split_points = boundaries.groupBy(*by).agg(
        F.sort_array(F.collect_set(score_col)).alias(_CUTS)
    )
    arrow_table = split_points.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return spark.createDataFrame(arrow_table, split_points.schema), max(
        map(len, arrow_table[_CUTS])
    )


def _assign_slices(
    df: DataFrame, by: Sequence[str], score_col: str, splits: DataFrame, max_splits: int
) -> DataFrame:
    df = join_group_values(df, F.broadcast(splits), by)
    score = F.col(score_col)
    split_index = F.col("_n_reached")

    # Binary search for the number of split points at or below the score, unrolled to stay in whole-stage codegen.
    df = df.withColumn("_n_reached", F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_splits.bit_length()))):
        should_advance = F.get(_CUTS, split_index + (step - 1)) <= score
        df = df.withColumn(
            "_n_reached", split_index + F.when(should_advance, step).otherwise(0)
        )

    is_tie = score.isNull() | F.get(_CUTS, split_index - 1).eqNullSafe(score)
    # The optimizer traces a join key by inlining its projections, which doubles the expression size with each
    # search step. Inlining stops at a generator, so the single-element explode acts as an optimization barrier.
    slice_id = F.explode(F.array(2 * split_index - is_tie.cast("int")))
    df = df.withColumn(_SLICE, slice_id).withColumn(_IS_CUT, F.col(_CUTS).isNotNull())
    return df.drop(_CUTS, "_n_reached").withColumn(
        _SALT, F.when(_is_tie_slice(), F.spark_partition_id()).otherwise(0)
    )


def median_by(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact median of `value_col` per group, along with any `extra_aggs`.

    Nulls are ignored, and for an even count the two middle values are averaged. `weight` names an optional
    frequency weight column. Unlike the built-in median, this never holds a whole group in memory.
    See `Ranking.of` for the requirements on `df`.
    """
    count = F.col(weight) if weight else F.lit(1)
    ranked = (
        Ranking.of(df, by, value_col)
        .accumulate(sum_above={"_reached": count}, total={"_size": count})
        .result()
    )
    upper = F.max(F.when(2 * F.col("_reached") >= F.col("_size"), F.col(value_col)))
    lower = F.max(F.when(2 * F.col("_reached") > F.col("_size"), F.col(value_col)))
    return ranked.groupBy(*by).agg(((upper + lower) / 2).alias(output_col), *extra_aggs)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first `n` rows of each group. If `place` is given, add the row number under that name.

    Spark also applies the limit before the shuffle, so skewed groups are reduced on the map side.
    """
    ranked = df.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    top_n = ranked.filter(F.col("_place") <= n)
    return top_n.withColumnRenamed("_place", place) if place else top_n.drop("_place")


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, for a few very large groups. `order_by` must not have ties.

    After a distributed sort each partition numbers its own rows, and staging keeps those numbers stable.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = stage(df.orderBy(*by, *order_by).withColumns(position_cols))
    sizes = sorted_df.groupBy(*by, "_range").agg(
        F.count("*").alias("size"), F.min("_position").alias("start")
    )
    n_preceding = F.sum("size").over(Window.partitionBy(*by).orderBy("_range")) - F.col(
        "size"
    )
    offsets = stage_lookup_table(
        sizes.select(*by, "_range", (n_preceding - F.col("start") + 1).alias("_shift"))
    )
    return sorted_df.join(offsets, [*by, "_range"]).select(
        *df.columns, F.expr("_position + _shift").alias(output_col)
    )
