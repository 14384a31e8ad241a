"""Retention time alignment and selection of peak groups that are consistent across runs.

Both steps take the output of `filter_passing_peakgroups`. Stage it first, since it is read more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.functions.statistics import least_squares_line, has_variance
from ionloom.operators.ranking import top_n_per_group
from ionloom.staging import stage_lookup_table, stage

# Default key columns that identify the same analyte across runs. Jobs can override them.
PRECURSOR_KEY = ("precursor_id",)


def _best_peakgroups(peakgroups: DataFrame, by: list[str]) -> DataFrame:
    return top_n_per_group(
        peakgroups, by, ["qvalue", F.desc_nulls_last("score"), "feature_id"]
    )


def best_targets(
    peakgroups: DataFrame, analyte_key: Sequence[str] = PRECURSOR_KEY
) -> DataFrame:
    """Return the best target peak group per run and analyte, with its `feature_id` and `rt`."""
    return _best_peakgroups(
        peakgroups.filter("decoy = 0"), [*analyte_key, "run_id"]
    ).select("run_id", *analyte_key, "feature_id", "rt")


def select_reference_run(best_targets_df: DataFrame) -> str | None:
    """Return the run with the most `best_targets` rows, breaking ties by ascending `run_id`."""
    top_run = (
        best_targets_df.groupBy("run_id")
        .count()
        .orderBy(F.desc("count"), "run_id")
        .first()
    )
    return top_run.run_id if top_run else None


def with_aligned_rt(df: DataFrame, mappings: DataFrame) -> DataFrame:
    return df.join(mappings, "run_id").withColumn(
        "aligned_rt", F.expr("intercept + slope * rt")
    )


def fit_rt_mappings(peakgroups: DataFrame) -> DataFrame:
    """Fit a linear mapping from each run's retention times to those of the reference run.

    The reference run has the most target precursors. Each fit uses the best peak groups of the precursors
    shared by both runs as anchors. The reference run and runs with fewer than two distinct anchor times
    get the identity mapping, with `fitted` set to false.
    """
    best_targets_df = stage(best_targets(peakgroups))
    reference_run = F.lit(select_reference_run(best_targets_df)).cast("string")

    reference_df = best_targets_df.filter(F.col("run_id") == reference_run).select(
        "precursor_id", F.col("rt").alias("base_rt")
    )
    slope, intercept = least_squares_line("rt", "base_rt")
    fits = (
        best_targets_df.join(reference_df, "precursor_id")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n"),
            slope.alias("slope"),
            intercept.alias("intercept"),
            has_variance("rt").alias("varies"),
        )
    )
    is_fitted = F.coalesce(
        F.col("varies") & (F.col("run_id") != reference_run), F.lit(False)
    )
    runs = peakgroups.select("run_id").distinct()
    return runs.join(fits, "run_id", "left").select(
        "run_id",
        reference_run.alias("base_run_id"),
        F.zeroifnull("n").alias("n_anchors"),
        F.when(is_fitted, F.col("slope")).otherwise(1.0).alias("slope"),
        F.when(is_fitted, F.col("intercept")).otherwise(0.0).alias("intercept"),
        is_fitted.alias("fitted"),
    )


def check_tolerance(max_rt_difference: float) -> None:
    if not max_rt_difference >= 0:
        raise ValueError(
            f"the time tolerance cannot be negative, got {max_rt_difference}"
        )


def match_across_runs(
    peakgroups: DataFrame,
    mappings: DataFrame,
    max_rt_difference: float,
    analyte_key: Sequence[str] = PRECURSOR_KEY,
) -> DataFrame:
    """Select the best peak group per run and analyte within `max_rt_difference` of the analyte's seed.

    The seed is the analyte's best peak group across all runs. Candidates outside the tolerance are
    excluded even if they score better, since they are probably misidentified (Röst et al. 2016).
    """
    analyte_key = list(analyte_key)
    aligned = with_aligned_rt(
        peakgroups, stage_lookup_table(mappings.select("run_id", "slope", "intercept"))
    )
    seeds = _best_peakgroups(aligned, analyte_key).selectExpr(
        *analyte_key, "feature_id AS seed", "aligned_rt AS seed_rt"
    )
    # Spark only splits a skewed join between plain shuffles, so stage before the join and rebalance after it.
    candidates = aligned.join(stage(seeds), analyte_key).filter(
        F.expr("abs(aligned_rt - seed_rt)") <= max_rt_difference
    )
    return _best_peakgroups(
        candidates.hint("rebalance"), [*analyte_key, "run_id"]
    ).selectExpr(
        "run_id",
        *analyte_key,
        "feature_id",
        "decoy",
        "rt",
        "aligned_rt",
        "intensity",
        "qvalue",
        "feature_id = seed AS is_seed",
    )
