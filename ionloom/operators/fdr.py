"""False discovery rate (FDR) estimation by target-decoy counting.

If T(s) targets and D(s) decoys in a group score at least s, the FDR at s is
`min(1, D(s) / max(1, T(s)))`. A row's q-value is the lowest FDR at which it would be accepted: the
minimum over the scores at or below its own (Elias and Gygi 2007; Käll et al. 2008).

These functions expect a 0/1 `decoy` column and scan their input several times, so pass a staged
table or a projection of one. Rows with a null score are not counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.operators.ranking import Ranking
from ionloom.operators.thresholds import find_lowest_passing_score
from ionloom.staging import stage_lookup_table


def false_discovery_rate(targets: Column, decoys: Column) -> Column:
    return F.least(F.lit(1.0), decoys / F.greatest(F.lit(1), targets))


def get_class_counts(weight_col: str | None = None) -> tuple[Column, Column]:
    """Return expressions for each row's target and decoy counts, optionally weighted by `weight_col`."""
    weight = F.col(weight_col) if weight_col else F.lit(1)
    return (1 - F.col("decoy")) * weight, F.col("decoy") * weight


def with_qvalues(
    rows: DataFrame,
    by: Sequence[str],
    score: str = "score",
    name: str = "qvalue",
    counts: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Add each row's q-value within its group, including for decoys. A null score gives a null q-value."""
    ranking, fdr = _compute_ranked_fdr(rows, by, score, counts or get_class_counts())
    return (
        ranking.accumulate(min_below={name: fdr}).result().drop("_targets", "_decoys")
    )


def stage_qvalues(
    rows: DataFrame,
    by: Sequence[str],
    score: str,
    name: str,
    counts: tuple[Column, Column],
) -> DataFrame:
    """Compute and stage the same result as `with_qvalues`, using one shuffle instead of two for large groups."""
    ranking, fdr = _compute_ranked_fdr(rows, by, score, counts)
    return ranking.staged_min_below(name, fdr, rows.columns)


def _compute_ranked_fdr(
    rows: DataFrame, by: Sequence[str], score: str, counts: tuple[Column, Column]
) -> tuple[Ranking, Column]:
    targets, decoys = counts
    ranking = Ranking.of(rows, by, score).accumulate(
        sum_above={"_targets": targets, "_decoys": decoys}
    )
    return ranking, false_discovery_rate(F.col("_targets"), F.col("_decoys"))


def compute_score_thresholds(
    rows: DataFrame,
    by: Sequence[str],
    max_q: float,
    score: str = "score",
    counts: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Return each group's lowest score with a q-value below `max_q`, and the target and decoy counts at that threshold."""
    return find_lowest_passing_score(
        rows,
        by,
        score,
        counts or get_class_counts(),
        lambda *totals: false_discovery_rate(*totals) < max_q,
    )


def filter_by_fdr(
    rows: DataFrame,
    by: Sequence[str],
    max_q: float,
    score: str = "score",
    counts: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Keep the rows whose q-value is below `max_q`, including decoys.

    Q-values are non-increasing in the score, so one score threshold per group is enough and the rows
    need not be ranked. Calling `with_qvalues` on the result reproduces the original q-values.
    """
    thresholds = stage_lookup_table(
        compute_score_thresholds(rows, by, max_q, score, counts).select(
            *by, "threshold"
        )
    )
    return (
        rows.join(thresholds, list(by))
        .filter(F.col(score) >= F.col("threshold"))
        .drop("threshold")
    )


def with_pvalues(rows: DataFrame, by: Sequence[str], score: str = "score") -> DataFrame:
    """Return the target rows with a decoy-based `pvalue`, the group's `pi0` and a corrected `qvalue`.

    `pi0` is the proportion of false targets, estimated from the p-values above 0.5 (Storey and
    Tibshirani 2003). All three columns are null for groups without decoys.
    """
    targets, decoys = get_class_counts()
    is_target = F.col("decoy") == 0
    pvalue = (1 + F.col("_decoys")) / (1 + F.col("_n_decoys"))
    ranking = Ranking.of(rows, by, score).accumulate(
        sum_above={"_targets": targets, "_decoys": decoys},
        total={"_n_targets": targets, "_n_decoys": decoys},
    )
    # Among targets with the same p-value, the lowest-scoring one has the full cumulative count and thus the minimum rate.
    ranking = ranking.accumulate(
        min_below={"_rate": F.when(is_target, F.try_divide(pvalue, "_targets"))},
        total={"_n_weak": (is_target & (pvalue > 0.5)).cast("int")},
    )
    pi0 = F.least(
        F.lit(1.0), F.greatest(F.lit(1), "_n_weak") / (0.5 * F.col("_n_targets"))
    )
    qvalue = F.least(F.lit(1.0), pi0 * F.col("_n_targets") * F.col("_rate"))
    estimates = {"pvalue": pvalue, "pi0": pi0, "qvalue": qvalue}
    estimate_cols = [
        F.when(F.col("_n_decoys") > 0, value).alias(name)
        for name, value in estimates.items()
    ]
    return ranking.result().filter(is_target).select(*rows.columns, *estimate_cols)
