"""Jobs that compare methods, classifiers, workflows and cutoffs on one experiment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.operators import summaries
from ionloom.operators.alignment import (
    check_tolerance,
    match_across_runs,
    fit_rt_mappings,
)
from ionloom.operators.confidence import FragmentEvidence
from ionloom.operators.fdr import get_class_counts
from ionloom.operators.fdr_correction import compute_corrected_yield
from ionloom.operators.matrix import export_matrix, build_quantity_rows
from ionloom.operators.peakgroups import (
    get_best_peptide_scores,
    get_best_protein_scores,
    score_features,
    with_decoy_flag,
)
from ionloom.operators.quantify import validate_method, quantify
from ionloom.operators.scores import Scores
from ionloom.plans.fragments import build_imported_evidence
from ionloom.plans.peakgroups import stage_imported_peakgroups
from ionloom.plans.quantification import get_matrix_runs
from ionloom.schemas import CELL, CLASSIFIER_IDS
from ionloom.settings import Cutoffs
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.staging import collect_run_ids, stage

_METHODS = ("top1", "top2", "top3", "top5", "mean", "median", "sum")


def compare_quant_methods(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    methods: Sequence[str] = _METHODS,
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Compare quantification methods on the same confident fragments by coverage and variation between runs.

    Writes `matrices`, with one TSV matrix per method.
    """
    methods = _validate_methods(methods)
    experiment = Experiment.of(spark, data)
    run_ids = get_matrix_runs(experiment)
    evidence = build_imported_evidence(experiment, model_id, cutoffs)
    quantities = stage(_quantify_per_method(evidence, methods))
    matrix_rows = build_quantity_rows(
        quantities, evidence.labels(), run_ids, by=["method"]
    )
    export_matrix(
        OutputStore(spark, output_dir),
        "matrices",
        stage(matrix_rows),
        run_ids,
        by="method",
    )
    return summaries.compute_method_statistics(quantities, methods)


def compare_quant_accuracy(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    methods: Sequence[str] = _METHODS,
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
    max_rt_difference: float = 30.0,
) -> DataFrame:
    """Measure how well each method, and the standard "aligned" areas, recover the known ratios between sample groups.

    Groups and amounts come from the experiment's `sample_sheet`. Writes `sample_sheet_issues`, which lists
    runs without a valid sample sheet row and rows without a matching run.
    """
    check_tolerance(max_rt_difference)
    methods = _validate_methods(methods)
    experiment = Experiment.of(spark, data)
    sample_sheet = experiment.sample_sheet
    is_usable = F.expr("sample_group IS NOT NULL AND relative_amount > 0")
    measured_runs = experiment.features.select(
        "run_id", F.lit(True).alias("was_measured")
    ).distinct()
    run_status = sample_sheet.select(
        "run_id", F.coalesce(is_usable, F.lit(False)).alias("is_usable")
    ).join(measured_runs, "run_id", "full")
    issue_type = (
        F.when(F.isnull("was_measured"), "no run")
        .when(F.isnull("is_usable"), "no row")
        .when(~F.col("is_usable"), "unusable row")
    )
    issues = run_status.select("run_id", issue_type.alias("issue")).dropna()
    OutputStore(spark, output_dir).report(
        "sample_sheet_issues", issues, "runs and sample sheet rows do not fit"
    )

    evidence = build_imported_evidence(experiment, model_id, cutoffs)
    filtered_quantities = _quantify_per_method(evidence, methods).select(
        "method", *CELL, "intensity"
    )
    aligned_quantities = _align_target_peakgroups(
        experiment, cutoffs, max_rt_difference
    ).select(F.lit("aligned"), *CELL, "intensity")
    return summaries.compute_ratio_accuracy(
        filtered_quantities.union(aligned_quantities), sample_sheet.filter(is_usable)
    )


def compare_classifiers(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_ids: Sequence[str] = CLASSIFIER_IDS,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Compare stored classifiers by the number of fragments and precursors that pass the cutoffs in each run."""
    experiment = Experiment.of(spark, data)
    models = experiment.classifiers(model_ids)
    evidence = FragmentEvidence.per_model(
        experiment, Scores.imported(experiment.imported_scores), models, cutoffs
    )
    return summaries.compute_classifier_yield(evidence)


def compare_workflows(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    method: str = "sum",
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
    max_rt_difference: float = 30.0,
) -> DataFrame:
    """Compare the areas of aligned target peak groups with the fragment-filtered quantities for each run."""
    validate_method(method)
    check_tolerance(max_rt_difference)
    experiment = Experiment.of(spark, data)
    filtered_quantities = quantify(
        build_imported_evidence(experiment, model_id, cutoffs).confident(), method
    )
    aligned_quantities = _align_target_peakgroups(
        experiment, cutoffs, max_rt_difference
    )
    return summaries.compute_quantity_agreement(
        aligned_quantities,
        filtered_quantities,
        experiment.features.select("run_id").distinct(),
    )


def fdr_cutoff_sweep(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    permilles: Sequence[int] = (1, 10, 50),
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Show how the peak-group and fragment cutoffs, in thousandths, change the matrix's size and completeness.

    Of `cutoffs`, only those for proteins and peptides apply.
    """
    experiment = Experiment.of(spark, data)
    max_cutoff = max(permilles) / 1000
    evidence = build_imported_evidence(
        experiment,
        model_id,
        replace(cutoffs, peakgroup=max_cutoff, fragment=max_cutoff),
    )
    return summaries.compute_cutoff_grid(
        evidence.confident_with_qvalues(),
        permilles,
        len(collect_run_ids(experiment.features)),
    )


def fdr_funnel(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Count the fragments, features, precursors, peptides and proteins remaining per run after each FDR filter."""
    return summaries.compute_fdr_funnel(
        build_imported_evidence(Experiment.of(spark, data), model_id, cutoffs)
    )


def fdr_correction_report(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    peakgroup_model_id: str = "peakgroup",
    model_id: str = "confident",
    max_q: float = 0.01,
    pi0: float | None = None,
    target_decoy_ratio: float | None = None,
) -> DataFrame:
    """Count passing targets at all four levels, correcting for class imbalance and the proportion of false targets.

    Returns one row per run for peak groups and fragments, and one row with a null `run_id` each for peptides
    and proteins. `pi0` and `target_decoy_ratio` are estimated per row unless provided.
    """
    if not (pi0 is None or 0 < pi0 <= 1) or not (
        target_decoy_ratio is None or target_decoy_ratio > 0
    ):
        raise ValueError(
            "pi0 must lie in (0, 1], and the target-to-decoy ratio must be positive"
        )
    experiment = Experiment.of(spark, data)
    model = experiment.peakgroup_model(peakgroup_model_id)
    peakgroups = stage(
        score_features(experiment.features, experiment.precursors, model)
    )
    peptides = stage(get_best_peptide_scores(peakgroups, experiment))
    evidence = build_imported_evidence(experiment, model_id, Cutoffs(fragment=max_q))
    fragments = evidence.fragments.filter("fragment_score IS NOT NULL")
    scores_per_level = [
        peakgroups.selectExpr(
            "'peakgroup' AS level", "run_id", "score", "decoy", "1L AS n"
        ),
        fragments.selectExpr(
            "'fragment'", "run_id", "fragment_score", "decoy", "n_proteins"
        ),
        peptides.selectExpr("'peptide'", "''", "score", "decoy", "1L"),
        stage(get_best_protein_scores(peptides, experiment)).selectExpr(
            "'protein'", "''", "score", "decoy", "1L"
        ),
    ]
    all_scores = reduce(DataFrame.union, scores_per_level)
    report = compute_corrected_yield(
        all_scores,
        ["level", "run_id"],
        get_class_counts("n"),
        max_q,
        pi0,
        target_decoy_ratio,
    )
    return report.withColumn("run_id", F.nullif("run_id", F.lit("")))


def identification_growth_approx(
    spark: SparkSession, data: ExperimentSource, *, max_q: float = 0.01
) -> DataFrame:
    """Estimate the cumulative count of distinct identifications as runs are added, using only run-level FDR control.

    Target counts plateau while decoy counts keep growing, which is why global FDR control is needed.
    """
    experiment = Experiment.of(spark, data)
    passing_peakgroups = Scores.imported(experiment.imported_scores).peakgroups.filter(
        F.col("peakgroup_qvalue") < max_q
    )
    identified_features = with_decoy_flag(
        experiment.features.join(passing_peakgroups, "feature_id", "left_semi"),
        experiment.precursors,
    )
    return summaries.estimate_identification_growth(
        identified_features, collect_run_ids(experiment.features)
    )


def _validate_methods(methods: Sequence[str]) -> list[str]:
    for method in methods:
        validate_method(method)
    return list(dict.fromkeys(methods))


def _quantify_per_method(
    evidence: FragmentEvidence, methods: Sequence[str]
) -> DataFrame:
    fragments = stage(evidence.confident())
    quantities_per_method = (
        quantify(fragments, method).withColumn("method", F.lit(method))
        for method in methods
    )
    return reduce(DataFrame.unionByName, quantities_per_method)


def _align_target_peakgroups(
    experiment: Experiment, cutoffs: Cutoffs, max_rt_difference: float
) -> DataFrame:
    passing_peakgroups = stage_imported_peakgroups(experiment, cutoffs)
    return match_across_runs(
        passing_peakgroups.filter("decoy = 0"),
        fit_rt_mappings(passing_peakgroups),
        max_rt_difference,
    )
