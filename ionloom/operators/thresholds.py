"""Exact score threshold search that sorts only the rows near the threshold."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.operators.ranking import Ranking, join_group_values, group_window
from ionloom.staging import ROWS_PER_TASK, stage_lookup_table, get_size_limit, stage

# Bins are logarithmic in the score's magnitude, so their count is a few hundred for typical scores and always bounded.
BINS_PER_LOG_UNIT = 128

Test = Callable[[Column, Column], Column]
_COUNT_COLUMNS = ("n_targets", "n_decoys")


def logarithmic_bin(score_col: str) -> Column:
    return F.floor(F.signum(score_col) * F.log1p(F.abs(score_col)) * BINS_PER_LOG_UNIT)


def find_lowest_passing_score(
    df: DataFrame,
    by: Sequence[str],
    score_col: str,
    counts: tuple[Column, Column],
    predicate: Test,
) -> DataFrame:
    """Find the lowest score per group at which the target and decoy counts at or above it satisfy `predicate`.

    Returns `threshold`, `n_targets` and `n_decoys`; groups with no passing score are omitted. `counts`
    gives the number of targets and decoys each row represents. `predicate` must be monotonic: more
    targets or fewer decoys must never make it fail. `df` is scanned up to three times, so pass a staged
    table or a projection of one.
    """
    columns = [
        F.col(score_col).alias("threshold"),
        *(count.alias(name) for name, count in zip(_COUNT_COLUMNS, counts)),
    ]
    candidates = df.select(*by, *columns).filter("threshold IS NOT NULL")
    n_rows = df.count()
    if n_rows > get_size_limit(df.sparkSession, ROWS_PER_TASK):
        candidates = stage(_prune_threshold_candidates(candidates, by, predicate))
        n_rows = None
    ranking = Ranking.of(candidates, by, "threshold", n_rows).accumulate(
        sum_above={name: F.col(name) for name in _COUNT_COLUMNS}
    )
    passing = ranking.result().filter(predicate(*map(F.col, _COUNT_COLUMNS)))
    max_counts = [F.max(name).alias(name) for name in _COUNT_COLUMNS]
    return passing.groupBy(*by).agg(F.min("threshold").alias("threshold"), *max_counts)


def _prune_threshold_candidates(
    candidates: DataFrame, by: Sequence[str], predicate: Test
) -> DataFrame:
    """Use a histogram to reduce the candidates to a much smaller table with the same threshold.

    The threshold's upper bound is the lowest bin that passes at its minimum score. Its lower bound is
    the lowest bin that would pass if all its targets ranked above its decoys. Rows below the lower bound
    cannot affect the result and are dropped; rows above the upper bound are aggregated into one row.
    """
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    bins = candidates.groupBy(*by, logarithmic_bin("threshold")).agg(
        F.min("threshold").alias("lowest"), *sums
    )

    targets, decoys = (
        F.sum(name).over(group_window(by, "lowest").orderBy(F.desc("lowest")))
        for name in _COUNT_COLUMNS
    )
    conditions = {
        "_floor": predicate(targets, decoys - F.col("n_decoys")),
        "_ceiling": predicate(targets, decoys),
    }
    bin_bounds = bins.withColumns(
        {
            name: F.when(condition, F.col("lowest"))
            for name, condition in conditions.items()
        }
    )
    bounds = stage_lookup_table(
        bin_bounds.groupBy(*by).agg(*(F.min(name).alias(name) for name in conditions))
    )

    pruned = join_group_values(candidates, bounds, by).filter("threshold >= _floor")
    return pruned.groupBy(*by, F.least("threshold", "_ceiling").alias("threshold")).agg(
        *sums
    )
