"""Peak group scoring and experiment-wide FDR control of peptides and proteins.

False positives accumulate across runs, so each peptide and protein is evaluated once, using its best
peak group in any run (Rosenberger et al. 2017).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import (
    all_not_null,
    concat_distinct,
    aliased_columns,
    unit_hash,
)
from ionloom.operators.fdr import with_qvalues
from ionloom.operators.library import passes_global_cutoffs, build_protein_links
from ionloom.operators.ranking import top_n_per_group
from ionloom.operators.scores import Scores
from ionloom.schemas import CELL
from ionloom.settings import Cutoffs
from ionloom.sources.experiment import Experiment, Model
from ionloom.staging import stage

log = logging.getLogger(__name__)


def subsample(features: DataFrame, ratio: float, seed: int) -> DataFrame:
    """Sample a fraction of each run's precursors with all their features, so competing peak groups stay together.

    Sampling uses a hash of the run, precursor and seed, so it is independent of row order and of other runs.
    """
    if not 0 < ratio <= 1:
        raise ValueError(f"the ratio must lie in (0, 1], got {ratio}")
    return features.filter(unit_hash(seed, *CELL) < ratio)


def draw_training_sample(features: DataFrame, ratio: float, seed: int) -> DataFrame:
    """Subsample labelled features, doubling the ratio until the sample contains every class in the input."""
    min_hashes = features.groupBy("decoy").agg(F.min(unit_hash(seed, *CELL))).collect()
    effective_ratio = ratio
    while any(min_hash >= effective_ratio for _, min_hash in min_hashes):
        effective_ratio = min(2 * effective_ratio, 1.0)
    if effective_ratio > ratio:
        log.warning(
            "a sample of %g of the precursors lacks targets or decoys; taking %g instead",
            ratio,
            effective_ratio,
        )
    return subsample(features, effective_ratio, seed)


def with_decoy_flag(
    features: DataFrame, precursors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up `decoy` in the library. With a left join it is null for unknown precursors."""
    return features.drop("decoy").join(
        precursors.select("precursor_id", "decoy"), "precursor_id", how
    )


def summarize_pooled_runs(features: DataFrame, precursors: DataFrame) -> DataFrame:
    """Count each run's target, decoy and unknown features, and its known and unknown precursors."""
    feature_counts = with_decoy_flag(
        features.groupBy(*CELL).count(), precursors, "left"
    )
    agg_exprs = {
        "n_features": "sum(count)",
        "n_targets": "sum(if(decoy = 0, count, 0))",
        "n_decoys": "sum(if(decoy = 1, count, 0))",
        "n_unknown": "sum(if(decoy IS NULL, count, 0))",
        "n_precursors": "count(decoy)",
        "n_unknown_precursors": "count_if(decoy IS NULL)",
    }
    return feature_counts.groupBy("run_id").agg(*aliased_columns(agg_exprs))


def get_populated_subscores(features: DataFrame, subscores: Sequence[str]) -> list[str]:
    """Return the `subscores` with at least one non-null value. Raise `ValueError` if there are none."""
    counts = features.agg(*map(F.count, subscores)).first() if subscores else ()
    if not any(counts):
        raise ValueError("the features have no sub-score with a value")
    return [name for name, count in zip(subscores, counts) if count]


def filter_usable_features(
    features: DataFrame, precursors: DataFrame, input_cols: Sequence[str]
) -> DataFrame:
    """Keep the features that can be scored: those with a known precursor and no nulls in `input_cols`."""
    return with_decoy_flag(features.filter(all_not_null(input_cols)), precursors)


def score_features(
    features: DataFrame, precursors: DataFrame, model: Model
) -> DataFrame:
    """Compute the `score` of each usable feature. Also supports streaming DataFrames."""
    usable = filter_usable_features(features, precursors, model.inputs)
    return usable.select(
        "run_id", "feature_id", "precursor_id", "decoy", model.score().alias("score")
    )


def with_run_qvalues(scored: DataFrame, output_col: str = "qvalue") -> DataFrame:
    """Add q-values computed within each run, counting each row individually."""
    return with_qvalues(stage(scored), ["run_id"], name=output_col).select(
        *scored.columns, output_col
    )


def with_global_qvalues(scored: DataFrame) -> DataFrame:
    """Add q-values computed over the whole table."""
    return with_qvalues(stage(scored), [])


def select_best_peakgroups(scored: DataFrame) -> DataFrame:
    """Select the top-scoring peak group per run and precursor.

    Include the candidate count, the runner-up score and a q-value computed among the run's selected peak groups.
    """
    top_two = top_n_per_group(
        scored, CELL, [F.desc("score"), "feature_id"], n=2, place="place"
    )
    top_scores = top_two.groupBy(*CELL).agg(
        F.expr("max(if(place = 1, feature_id, NULL))").alias("feature_id"),
        F.max("decoy").alias("decoy"),
        F.max("score").alias("score"),
        F.expr("max(if(place = 2, score, NULL))").alias("runner_up_score"),
    )
    candidate_counts = scored.groupBy(*CELL).agg(F.count("*").alias("n_candidates"))
    best = top_scores.join(candidate_counts, CELL).select(
        "run_id",
        "precursor_id",
        "feature_id",
        "decoy",
        "score",
        "n_candidates",
        "runner_up_score",
    )
    return with_run_qvalues(best, "precursor_qvalue")


def get_best_peptide_scores(
    scored: DataFrame, experiment: Experiment, *agg_exprs: Column
) -> DataFrame:
    """Return each known peptide's `decoy` flag, any extra aggregates, and its best `score` across runs and charges."""
    precursors = experiment.precursors.select("precursor_id", "peptide_id")
    peptides = precursors.join(
        experiment.peptides.select("peptide_id", "decoy"), "peptide_id"
    )
    joined = scored.drop("decoy").join(peptides, "precursor_id")
    return joined.groupBy("peptide_id", "decoy").agg(
        *agg_exprs, F.max("score").alias("score")
    )


def infer_peptides(
    scored: DataFrame, experiment: Experiment, previous: DataFrame | None = None
) -> DataFrame:
    """Compute each peptide's best score, the number of runs it was scored in, and its q-value.

    To update incrementally, pass the `previous` result for other runs and the same library; the output covers all runs.
    """
    best = get_best_peptide_scores(
        scored, experiment, F.count_distinct("run_id").alias("n_runs")
    )
    if previous is not None:
        combined = best.unionByName(previous.select(*best.columns))
        best = combined.groupBy("peptide_id", "decoy").agg(
            F.sum("n_runs").alias("n_runs"), F.max("score").alias("score")
        )
    return with_global_qvalues(best)


def get_best_protein_scores(peptides: DataFrame, experiment: Experiment) -> DataFrame:
    """Return each protein's `decoy` flag and best peptide `score`. A shared peptide counts towards all its proteins."""
    best = (
        experiment.peptide_protein_mapping.distinct()
        .join(peptides.select("peptide_id", "score"), "peptide_id")
        .groupBy("protein_id")
        .agg(F.count("*").alias("n_peptides"), F.max("score").alias("score"))
    )
    return experiment.proteins.select("protein_id", "decoy").join(best, "protein_id")


def infer_proteins(peptides: DataFrame, experiment: Experiment) -> DataFrame:
    """Compute each protein's best peptide score and its q-value."""
    return with_global_qvalues(get_best_protein_scores(peptides, experiment))


def filter_passing_peakgroups(
    experiment: Experiment, scores: Scores, cutoffs: Cutoffs
) -> DataFrame:
    """Keep the peak groups that pass the run-level, peptide and protein q-value cutoffs, including decoys."""
    precursors = (
        build_protein_links(experiment, scores)
        .filter(passes_global_cutoffs(cutoffs))
        .groupBy(
            "precursor_id", "modified_sequence", "precursor_charge", "precursor_decoy"
        )
        .agg(concat_distinct("protein_accession").alias("proteins"))
    )
    return (
        experiment.features.join(
            scores.peakgroups.filter(F.col("peakgroup_qvalue") < cutoffs.peakgroup),
            "feature_id",
        )
        .join(precursors, "precursor_id")
        .selectExpr(
            "run_id",
            "feature_id",
            "precursor_id",
            "modified_sequence",
            "precursor_charge AS charge",
            "proteins",
            "precursor_decoy AS decoy",
            "exp_rt AS rt",
            "area_intensity AS intensity",
            "peakgroup_score AS score",
            "peakgroup_qvalue AS qvalue",
        )
    )
