"""Summary statistics on how FDR control and the choice of method affect an experiment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ionloom.functions.columns import aliased_columns
from ionloom.functions.statistics import correlation
from ionloom.operators.confidence import FragmentEvidence
from ionloom.operators.fdr import compute_score_thresholds
from ionloom.operators.ranking import median_by
from ionloom.schemas import CELL
from ionloom.staging import create_local_df, stage_lookup_table, stage

FUNNEL_STAGES = ("all", "identified", "peakgroup", "fragment")
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def compute_fdr_funnel(evidence: FragmentEvidence) -> DataFrame:
    """Count the distinct fragments, features, precursors, peptides and proteins remaining per run and FDR stage.

    Stages are nested, so each entity only needs the maximum `depth` (last stage passed) of its fragments.
    """
    thresholds = compute_score_thresholds(
        evidence.fragments,
        ["run_id"],
        evidence.cutoffs.fragment,
        "fragment_score",
        evidence.counts,
    )
    depth = (
        F.when(
            evidence.passes_upper_levels
            & (F.col("fragment_score") >= F.col("threshold")),
            3,
        )
        .when(evidence.passes_upper_levels, 2)
        .otherwise(F.col("is_identified").cast("int"))
    )

    def max_depth_by(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy("run_id", key).agg(F.max("depth").alias("depth"))

    fragments = evidence.fragments.join(
        stage_lookup_table(thresholds), "run_id", "left"
    ).withColumn("depth", depth)
    precursors = stage(max_depth_by(fragments, "precursor_id"))
    linked = precursors.join(evidence.links, "precursor_id").withColumn(
        "depth", F.expr("if(is_identified, depth, 0)")
    )
    entities = {
        "n_fragments": fragments,
        "n_features": max_depth_by(fragments, "feature_id"),
        "n_precursors": precursors,
        "n_peptides": max_depth_by(linked, "peptide_id"),
        "n_proteins": max_depth_by(linked, "protein_id"),
    }
    tagged_dfs = (
        df.select("run_id", "depth", F.lit(kind).alias("kind"))
        for kind, df in entities.items()
    )
    depth_counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("run_id", "kind", "depth")
        .count()
    )
    per_stage = depth_counts.select(
        "*", F.posexplode(F.lit(list(FUNNEL_STAGES))).alias("needed", "stage")
    )
    count_aggs = [
        F.expr(f"sum(if(kind = '{kind}' AND depth >= needed, count, 0))").alias(kind)
        for kind in entities
    ]
    return per_stage.groupBy("run_id", "stage").agg(*count_aggs)


def compute_cutoff_grid(
    fragments: DataFrame, permilles: Sequence[int], n_runs: int
) -> DataFrame:
    """Size and completeness of the matrix for each pair of a peak-group and a fragment cutoff.

    `fragments` are the confident fragments under the loosest pair. All pairs are counted in one
    pass, each in a column of its own.
    """
    cutoff_pairs = {
        f"n{i}": pair for i, pair in enumerate(product(permilles, repeat=2))
    }
    cell_aggs = [
        F.count_if(
            (F.col("peakgroup_qvalue") < peakgroup / 1000)
            & (F.col("fragment_qvalue") < fragment / 1000)
        ).alias(name)
        for name, (peakgroup, fragment) in cutoff_pairs.items()
    ]
    precursor_aggs = [
        F.expr(
            f"struct(sum({name}) AS fragments, count_if({name} > 0) AS cells) AS {name}"
        )
        for name in cutoff_pairs
    ]
    totals_sql = ", ".join(
        f"struct({peakgroup:d} AS peakgroup_permille, {fragment:d} AS fragment_permille,"
        f" zeroifnull(sum({name}.fragments)) AS n_fragments, zeroifnull(sum({name}.cells)) AS n_cells,"
        f" count_if({name}.cells > 0) AS n_precursors)"
        for name, (peakgroup, fragment) in cutoff_pairs.items()
    )
    precursors = (
        fragments.groupBy(*CELL)
        .agg(*cell_aggs)
        .groupBy("precursor_id")
        .agg(*precursor_aggs)
    )
    grid = precursors.agg(F.expr(f"array({totals_sql})").alias("grid")).select(
        F.inline("grid")
    )
    return grid.withColumn(
        "completeness", F.try_divide("n_cells", F.col("n_precursors") * n_runs)
    )


def compute_classifier_yield(evidence: FragmentEvidence) -> DataFrame:
    """Per model and run, what passes the fragment cutoff alone and what passes all four."""
    is_confident = evidence.passes_upper_levels
    aggs = {
        "n_targets": F.count_if(F.col("decoy") == 0),
        "n_decoys": F.count_if(F.col("decoy") == 1),
        "n_confident": F.count_if(is_confident),
        "n_precursors": F.count_distinct(F.when(is_confident, F.col("precursor_id"))),
        "total_intensity": F.sum(F.when(is_confident, F.col("apex_intensity"))),
    }
    stats = (
        evidence.within_fragment_fdr().groupBy(*evidence.by).agg(*aliased_columns(aggs))
    )
    groups = evidence.fragments.select(*evidence.by).distinct()
    return groups.join(stats, list(evidence.by), "left").fillna(0, list(aggs))


def compute_method_statistics(
    quantities: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Compute coverage, median intensity and median CV across runs per `method`. `quantities` must be staged."""
    measured = quantities.filter("intensity IS NOT NULL")
    cv = F.expr(
        "if(avg(intensity) > 0, try_divide(stddev_samp(intensity), avg(intensity)), NULL)"
    )
    precursors = stage(
        measured.groupBy("method", "precursor_id")
        .agg(cv.alias("cv"))
        .drop("precursor_id")
    )
    intensity_stats = median_by(
        measured,
        ["method"],
        "intensity",
        "median_intensity",
        F.count("*").alias("n_values"),
    )
    cv_stats = median_by(
        precursors, ["method"], "cv", "median_cv", F.count("*").alias("n_precursors")
    )
    methods_df = create_local_df(
        quantities.sparkSession, [(method,) for method in methods], {"method": "string"}
    )
    joined = methods_df.join(intensity_stats, "method", "left").join(
        cv_stats, "method", "left"
    )
    count_cols = ["n_values", "n_precursors"]
    return joined.fillna(0, count_cols).select(
        "method", *count_cols, "median_intensity", "median_cv"
    )


def compute_quantity_agreement(
    standard: DataFrame, filtered: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute, for each of `runs`, the overlap of two sets of positive quantities and their agreement on it."""
    positive_dfs = [
        df.filter("intensity > 0").select(*CELL, F.col("intensity").alias(name))
        for name, df in (("standard", standard), ("filtered", filtered))
    ]
    pairs = stage(
        positive_dfs[0]
        .join(positive_dfs[1], CELL, "full")
        .withColumn("ratio", F.col("filtered") / F.col("standard"))
    )
    log_intensities = [
        F.when(F.col("ratio").isNotNull(), F.log(name))
        for name in ("standard", "filtered")
    ]
    count_aggs = {
        "n_both": F.count("ratio"),
        "n_standard_only": F.count_if(F.isnull("filtered")),
        "n_filtered_only": F.count_if(F.isnull("standard")),
    }
    aggs = [
        *aliased_columns(count_aggs),
        correlation(*log_intensities).alias("log_correlation"),
    ]
    per_run = runs.join(
        median_by(pairs, ["run_id"], "ratio", "median_ratio", *aggs), "run_id", "left"
    )
    return per_run.fillna(0, list(count_aggs)).select(
        "run_id", *count_aggs, "median_ratio", "log_correlation"
    )


def estimate_identification_growth(
    identified: DataFrame, runs: Sequence[str]
) -> DataFrame:
    """Count target precursors per run and estimate the cumulative distinct targets and decoys, in `runs` order.

    Each run is aggregated to one HyperLogLog sketch per class (target or decoy). The cumulative
    estimates come from a running union of these sketches.
    """
    aggs = {"n": F.count("*"), "sketch": F.hll_sketch_agg("precursor_id", SKETCH_BITS)}
    sketches = (
        identified.select(*CELL, "decoy")
        .distinct()
        .groupBy("run_id", "decoy")
        .agg(*aliased_columns(aggs))
    )
    keys = [
        (run, run_no, decoy)
        for run_no, run in enumerate(runs, start=1)
        for decoy in (0, 1)
    ]
    keys_df = create_local_df(
        identified.sparkSession,
        keys,
        {"run_id": "string", "run_no": "int", "decoy": "int"},
    )
    cumulative = F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(Window.partitionBy("decoy").orderBy("run_no"))
    )
    growth = keys_df.join(sketches, ["run_id", "decoy"], "left").withColumn(
        "so_far", cumulative
    )
    return growth.groupBy("run_id", "run_no").agg(
        F.expr("max(if(decoy = 0, zeroifnull(n), 0))").alias("n_targets"),
        F.expr("max(if(decoy = 0, so_far, 0))").alias("cumulative_targets"),
        F.expr("max(if(decoy = 1, so_far, 0))").alias("cumulative_decoys"),
    )


def compute_ratio_accuracy(quantities: DataFrame, samples: DataFrame) -> DataFrame:
    """Compare precursor log2 ratios with those of the loaded amounts, per `method` and pair of sample groups.

    `samples` maps each run to its `sample_group` and a positive `relative_amount`. A precursor is included
    in a group only if it has a positive intensity in at least two of the group's runs.
    """
    aggs = {
        "n": F.count("*"),
        "level": F.avg(F.log2("intensity")),
        "load": F.avg(F.log2("relative_amount")),
    }
    measured = quantities.filter("intensity > 0").join(
        stage_lookup_table(samples), "run_id"
    )
    means = stage(
        measured.groupBy("method", "precursor_id", "sample_group")
        .agg(*aliased_columns(aggs))
        .filter("n > 1")
    )
    left, right = (
        means.selectExpr(
            "method",
            "precursor_id",
            f"sample_group AS group_{side}",
            f"struct(level, load) AS {side}",
        )
        for side in "ab"
    )
    keys = ["method", "group_a", "group_b"]
    error_sql = "(b.level - a.level) - (b.load - a.load)"
    metrics = {
        "median_log_ratio": "b.level - a.level",
        "median_error": error_sql,
        "median_abs_error": f"abs({error_sql})",
    }
    ratios = (
        left.join(right, ["method", "precursor_id"])
        .filter("group_a < group_b")
        .select(*keys, *aliased_columns(metrics))
    )
    unpivoted = stage(ratios).unpivot(keys, list(metrics), "figure", "value")
    medians = median_by(
        unpivoted,
        [*keys, "figure"],
        "value",
        "value",
        F.count("*").alias("n_precursors"),
    )
    return (
        medians.groupBy(*keys, "n_precursors")
        .pivot("figure", list(metrics))
        .max("value")
    )
