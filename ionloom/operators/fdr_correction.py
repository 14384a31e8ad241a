"""FDR correction for target-decoy class imbalance and the proportion of false targets (pi0)."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import aliased_columns
from ionloom.operators.fdr import false_discovery_rate
from ionloom.operators.ranking import Ranking


def compute_corrected_yield(
    df: DataFrame,
    by: Sequence[str],
    counts: tuple[Column, Column],
    max_q: float,
    pi0: float | None = None,
    target_decoy_ratio: float | None = None,
) -> DataFrame:
    """Count the targets with a q-value below `max_q` in each group, with and without FDR correction.

    `df` must be staged and have a `score` column. The correction multiplies the count-based FDR by `pi0`
    and the target-decoy ratio. By default, the ratio is computed per group and `pi0` is estimated as in
    `with_pvalues`. The comparison with `max_q` uses exact integer arithmetic, so an FDR equal to the
    threshold is rejected. The corrected metrics are null for groups that lack a class.
    """
    (targets, decoys), n_targets, n_decoys = (
        counts,
        F.col("n_targets"),
        F.col("n_decoys"),
    )
    ranking = Ranking.of(df, by, "score").accumulate(
        sum_above={"_targets": targets, "_decoys": decoys},
        total={"n_targets": targets, "n_decoys": decoys},
    )
    is_pvalue_above_half = 2 * (1 + F.col("_decoys")) > 1 + n_decoys
    ranked = ranking.accumulate(
        total={"_n_weak": F.when(is_pvalue_above_half, targets).otherwise(0)}
    ).result()

    pi0_fraction = (
        (F.least(n_targets, 2 * F.greatest(F.lit(1), "_n_weak")), n_targets)
        if pi0 is None
        else _as_fraction(pi0)
    )
    ratio = (
        (n_targets, n_decoys)
        if target_decoy_ratio is None
        else _as_fraction(target_decoy_ratio)
    )
    # When both are estimated, the target count cancels out, which keeps the products small.
    numerators, denominators = (
        ([pi0_fraction[0]], [n_decoys])
        if pi0 is None and target_decoy_ratio is None
        else zip(pi0_fraction, ratio)
    )
    threshold = _as_fraction(max_q)
    passes = _multiply_factors(
        *numerators, "_decoys", threshold[1]
    ) < _multiply_factors(*denominators, F.greatest(F.lit(1), "_targets"), threshold[0])

    def count_accepted_targets(condition: Column) -> Column:
        return F.zeroifnull(F.max(F.when(condition, F.col("_targets"))))

    corrected_metrics = {
        "pi0": F.max(F.try_divide(*pi0_fraction)),
        "n_corrected": count_accepted_targets(passes),
        "score_cutoff": F.min(F.when(passes & (targets > 0), F.col("score"))),
    }
    metrics = {
        name: F.when((n_targets > 0) & (n_decoys > 0), value)
        for name, value in corrected_metrics.items()
    }
    metrics["n_plain"] = count_accepted_targets(
        false_discovery_rate(F.col("_targets"), F.col("_decoys")) < max_q
    )
    summary = ranked.groupBy(*by, n_targets, n_decoys).agg(*aliased_columns(metrics))
    return summary.select(
        *by, n_targets, n_decoys, "pi0", "n_plain", "n_corrected", "score_cutoff"
    )


def _as_fraction(value: float) -> tuple[Column, Column]:
    fraction = Fraction(value).limit_denominator(10**9)
    return F.lit(fraction.numerator), F.lit(fraction.denominator)


def _multiply_factors(*factors: Column | str) -> Column:
    product = F.lit(1).cast("decimal(38, 0)")
    for factor in factors:
        product *= F.col(factor) if isinstance(factor, str) else factor
    return product
