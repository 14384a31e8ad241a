"""Q-value estimation from score histograms.

Both estimators aggregate each group into a bounded histogram and join the result back to the input,
which avoids sorting the input rows. See `ionloom.operators.fdr` for the input requirements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ionloom.operators.fdr import get_class_counts, false_discovery_rate, with_qvalues
from ionloom.operators.ranking import join_group_values
from ionloom.operators.thresholds import logarithmic_bin
from ionloom.staging import stage_lookup_table, stage

# Histograms extend at most this many interquartile ranges beyond the quartiles of the group's scores.
_OUTLIER_FENCE = 6.0
_KERNEL_RADIUS = 4.0
_IQR_PER_STDDEV = 1.349


def _compute_score_ranges(rows: DataFrame, by: Sequence[str], score: str) -> DataFrame:
    """Compute each group's score range as `_low` and `_span`, using quantiles for robustness to outliers.

    The quantiles come from a fixed logarithmic histogram, which unlike a sketch does not depend on row order.
    If ties make the interquartile range zero, wider quantiles are used as a fallback.
    """
    bin_aggs = (
        F.min(score).alias("_min"),
        F.max(score).alias("_max"),
        F.count(score).alias("_n"),
    )
    group_window = Window.partitionBy(*by)
    running_total = F.sum("_n").over(group_window.orderBy("_min"))
    cumulative_counts = {
        "_through": running_total,
        "_before": running_total - F.col("_n"),
    }
    bins = rows.groupBy(*by, logarithmic_bin(score)).agg(*bin_aggs)
    bins = bins.withColumns(
        {
            name: F.try_divide(n, F.sum("_n").over(group_window))
            for name, n in cumulative_counts.items()
        }
    )

    def quantile_bounds(tail: float) -> tuple[Column, Column]:
        return F.expr(f"min(if(_through >= {tail}, _min, NULL))"), F.expr(
            f"max(if(_before < 1 - {tail}, _max, NULL))"
        )

    margin = _OUTLIER_FENCE * F.coalesce(
        *(
            F.nullifzero(upper - lower)
            for lower, upper in map(quantile_bounds, (0.25, 0.02, 0.0))
        )
    )
    lower, upper = quantile_bounds(0.25)
    low = F.greatest(F.min("_min"), lower - margin)
    high = F.least(F.max("_max"), upper + margin)
    return bins.groupBy(*by).agg(
        low.alias("_low"), F.when(high > low, high - low).alias("_span")
    )


def _with_score_bins(
    rows: DataFrame, by: Sequence[str], score: str, n_bins: int
) -> DataFrame:
    """Add `_position`, the score rescaled to [0, `n_bins`], and its `_bin`. Outliers are clamped to the range."""
    score_ranges = stage_lookup_table(_compute_score_ranges(rows, by, score))
    normalized_score = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), (F.col(score) - F.col("_low")) / F.col("_span"))
    )
    has_score = F.col(score).isNotNull()
    scaled = rows.join(score_ranges, list(by)).withColumn(
        "_position", F.when(has_score, normalized_score * n_bins)
    )
    bin_index = F.least(F.floor("_position"), F.lit(n_bins - 1)).cast("int")
    return scaled.withColumn("_bin", F.when(has_score, bin_index)).drop("_low", "_span")


def _build_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    counts: tuple[Column, Column],
    *extra_aggs: Column,
) -> DataFrame:
    totals = F.sum(counts[0]).alias("_targets"), F.sum(counts[1]).alias("_decoys")
    return (
        rows.filter(F.col("_bin").isNotNull()).groupBy(*keys).agg(*totals, *extra_aggs)
    )


def with_approximate_qvalues(
    rows: DataFrame,
    by: Sequence[str],
    score: str = "score",
    name: str = "approx_qvalue",
    counts: tuple[Column, Column] | None = None,
    *,
    absolute_error: float = 0.001,
    relative_error: float = 0.05,
    n_bins: int = 2048,
) -> DataFrame:
    """Add q-values that overestimate the exact ones by less than the larger of the two error tolerances.

    Scores are rounded down to the minimum score in their bin, where the FDR is known exactly. The lower
    bound on the FDR within a bin assumes that all its targets rank above its decoys. If the gap between
    the two exceeds the tolerance, the bin keeps its exact scores, so the error bound holds for any data.
    This fallback is rare in large runs.
    """
    counts = counts or get_class_counts()
    binned = _with_score_bins(rows, by, score, n_bins)
    bins = _build_histogram(
        binned, [*by, "_bin"], counts, F.min(score).alias("_lowest")
    )
    desc_window = Window.partitionBy(*by).orderBy(F.desc("_bin"))
    targets = F.sum("_targets").over(desc_window)
    decoys = F.sum("_decoys").over(desc_window)
    fdr_lower_bound = false_discovery_rate(targets, decoys - F.col("_decoys"))
    max_error = false_discovery_rate(targets, decoys) - fdr_lower_bound
    is_within_tolerance = max_error < F.greatest(
        F.lit(absolute_error), relative_error * fdr_lower_bound
    )
    bin_levels = stage(
        bins.select(
            *by, "_bin", F.when(is_within_tolerance, F.col("_lowest")).alias("_level")
        )
    )

    quantized = join_group_values(binned, bin_levels, [*by, "_bin"]).withColumn(
        "_level", F.coalesce("_level", score)
    )
    levels = stage(_build_histogram(quantized, [*by, "_level"], counts))
    levels = with_qvalues(
        levels, by, "_level", name, (F.col("_targets"), F.col("_decoys"))
    )
    return join_group_values(
        quantized, stage(levels.select(*by, "_level", name)), [*by, "_level"]
    ).select(*rows.columns, name)


def with_smoothed_qvalues(
    rows: DataFrame,
    by: Sequence[str],
    score: str = "score",
    name: str = "smoothed_qvalue",
    counts: tuple[Column, Column] | None = None,
    *,
    n_bins: int = 512,
) -> DataFrame:
    """Add q-values from kernel density estimates of each group's target and decoy scores.

    Count-based q-values form a step function and are 0 above the best decoy. Smoothed q-values decrease
    continuously with the score, so they also distinguish the most confident rows. Each class uses a Gaussian
    kernel with Silverman's robust bandwidth. Q-values are computed at the bin edges and linearly interpolated.
    """
    binned = _with_score_bins(rows, by, score, n_bins)
    density = _smooth_histogram(
        _build_histogram(binned, [*by, "_bin"], counts or get_class_counts()),
        by,
        n_bins,
    )

    group_window = Window.partitionBy(*by)
    desc_window = group_window.orderBy(F.desc("_bin"))
    asc_window = group_window.orderBy("_bin")
    fdr = false_discovery_rate(
        F.sum("_targets").over(desc_window), F.sum("_decoys").over(desc_window)
    )
    edges = density.withColumn("_rate", fdr).withColumn(
        "_at_start", F.min("_rate").over(asc_window)
    )
    end_qvalue = F.coalesce(F.lead("_at_start").over(asc_window), "_at_start")
    edges = stage(edges.select(*by, "_bin", "_at_start", end_qvalue.alias("_at_end")))

    qvalue_delta = (F.col("_position") - F.col("_bin")) * (
        F.col("_at_start") - F.col("_at_end")
    )
    qvalue = F.greatest(F.col("_at_start") - qvalue_delta, "_at_end")
    return join_group_values(binned, edges, [*by, "_bin"]).select(
        *rows.columns, qvalue.alias(name)
    )


def _smooth_histogram(bins: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    """Smooth the bin counts with a Gaussian kernel. Out-of-range mass is added to the first or last bin."""
    masses = bins.unpivot(
        [*by, "_bin"], ["_targets", "_decoys"], "_class", "_mass"
    ).filter("_mass > 0")
    class_window = Window.partitionBy(*by, "_class")
    total, bin_sum, bin_sum_sq = (
        F.sum(F.col("_mass") * F.pow("_bin", F.lit(power))).over(class_window)
        for power in range(3)
    )
    stddev = F.sqrt(
        F.greatest(bin_sum_sq / total - F.pow(bin_sum / total, 2), F.lit(0.0))
    )
    masses = masses.withColumn(
        "_through", F.sum("_mass").over(class_window.orderBy("_bin")) / total
    )
    lower, upper = (
        F.min(F.when(F.col("_through") >= quantile, F.col("_bin"))).over(class_window)
        for quantile in (0.25, 0.75)
    )
    robust_stddev = F.least(stddev, (upper - lower) / _IQR_PER_STDDEV)
    masses = masses.withColumn(
        "_bandwidth", F.greatest(0.9 * robust_stddev * F.pow(total, -0.2), F.lit(1.0))
    )

    radius = F.ceil(_KERNEL_RADIUS * F.col("_bandwidth")).cast("int")
    exploded = masses.withColumn("_offset", F.explode(F.sequence(-radius, radius)))
    kernel = F.exp(-0.5 * F.pow(F.col("_offset") / F.col("_bandwidth"), 2)) / (
        F.col("_bandwidth") * F.sqrt(2 * F.pi())
    )
    output_bin = F.greatest(
        F.lit(0), F.least(F.lit(n_bins - 1), F.col("_bin") + F.col("_offset"))
    )
    smoothed_counts = [
        F.sum(
            F.when(F.col("_class") == name, F.col("_mass") * kernel).otherwise(0.0)
        ).alias(name)
        for name in ("_targets", "_decoys")
    ]
    return exploded.groupBy(*by, output_bin.alias("_bin")).agg(*smoothed_counts)
