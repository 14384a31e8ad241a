"""Jobs that train and apply the peak-group model and control the FDR of peptides and proteins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.linear import LinearModel
from ionloom.operators import peakgroups
from ionloom.operators.discriminant import learn_model
from ionloom.operators.fdr import with_pvalues
from ionloom.operators.scores import Scores
from ionloom.plans.ingest import stack_databases
from ionloom.settings import Cutoffs, Learning
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.models import save_models
from ionloom.sources.output import OutputStore
from ionloom.staging import create_local_df, stage

EXPORT_ORDER = ["precursor_id", "rt", "feature_id"]


def pool_runs(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    features: DataFrame | None = None,
) -> DataFrame:
    """Join the features of all runs to a single copy of the library and return match counts per run.

    Pass `features` to pool subsampled or reduced runs instead of full runs. Writes `pooled_features`,
    `pooled_library`, and `unknown_features` for features whose precursor is not in the library.
    """
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    features = experiment.features if features is None else features
    library_df = output.write("pooled_library", experiment.precursors)
    output.write("pooled_features", peakgroups.with_decoy_flag(features, library_df))
    output.write(
        "unknown_features", features.join(library_df, "precursor_id", "left_anti")
    )
    return peakgroups.summarize_pooled_runs(features, library_df)


def subsample_runs(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    ratio: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Draw a deterministic sample of each run's precursors, including all their features.

    Writes `sampled_features` partitioned by run.
    """
    sample_df = peakgroups.subsample(Experiment.of(spark, data).features, ratio, seed)
    written_df = OutputStore(spark, output_dir).write(
        "sampled_features", sample_df, by="run_id"
    )
    return written_df.select("feature_id", "run_id", "precursor_id", "exp_rt")


def learn_peakgroup_model(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    learning: Learning = Learning(),
) -> DataFrame:
    """Train a linear model of the peak-group sub-scores on a pooled sample of the runs.

    The inputs are the `var_*` columns of `features` that are not entirely null. Writes `pooled_sample`, the model
    `peakgroup` to `model_weights`, and the confident targets of each iteration to `learning_progress`.
    """
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    inputs = _resolve_and_report_inputs(
        experiment, experiment.peakgroup_subscores, output
    )
    return save_models(
        output, {"peakgroup": learn_from_sample(experiment, inputs, output, learning)}
    ).drop("model_id")


def ms1ms2_scoring_workflow(
    spark: SparkSession,
    database_dir: str,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    model_id: str = "peakgroup",
    learning: Learning = Learning(),
) -> DataFrame:
    """Train and apply the peak-group model on the MS1 and MS2 sub-scores available in the run databases.

    `data` provides the library. The inputs are the sub-scores that exist in every file and are not entirely null;
    `subscore_issues` and `empty_subscores` list the excluded ones. Writes the tables of `ingest_run_databases` and
    `learn_peakgroup_model`, plus `scored_peakgroups` partitioned by run, with all inputs. Returns the scored peak groups.
    """
    output = OutputStore(spark, output_dir)
    features_df, _, subscores = stack_databases(database_dir, output)
    experiment = Experiment.of(spark, data).with_tables(features=features_df)
    inputs = _resolve_and_report_inputs(experiment, subscores.of_features, output)
    model = learn_from_sample(experiment, inputs, output, learning)
    save_models(output, {model_id: model})

    key_columns = ["run_id", "feature_id", "precursor_id", "decoy"]
    usable_df = peakgroups.filter_usable_features(
        experiment.features, experiment.precursors, inputs
    )
    qvalues_df = peakgroups.with_run_qvalues(
        usable_df.select(*key_columns, *inputs, model.score().alias("score"))
    )
    scored_df = output.write("scored_peakgroups", qvalues_df, by="run_id")
    return scored_df.select(
        *key_columns, F.lit(len(inputs)).alias("n_inputs"), "score", "qvalue"
    )


def learn_from_sample(
    experiment: Experiment,
    inputs: Sequence[str],
    output: OutputStore,
    learning: Learning,
) -> LinearModel:
    """Train a model on a pooled sample of the experiment's features, and write the sample and training progress."""
    usable_df = peakgroups.filter_usable_features(
        experiment.features, experiment.precursors, inputs
    )
    sample_df = output.write(
        "pooled_sample",
        peakgroups.draw_training_sample(usable_df, learning.ratio, learning.seed),
    )
    training_result = learn_model(sample_df, inputs, learning)
    output.write("learning_progress", training_result.progress.coalesce(1))
    return training_result.model


def _resolve_and_report_inputs(
    experiment: Experiment, subscores: Sequence[str], output: OutputStore
) -> list[str]:
    inputs = peakgroups.get_populated_subscores(experiment.features, subscores)
    empty_subscores_df = create_local_df(
        output.spark,
        [(name,) for name in subscores if name not in inputs],
        {"subscore": "string"},
    )
    output.report(
        "empty_subscores",
        empty_subscores_df.coalesce(1),
        "sub-scores have no value and were left out",
    )
    return inputs


def score_peakgroups(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    model_id: str = "peakgroup",
) -> DataFrame:
    """Score every peak group with a stored model and compute its q-value within its run.

    Features with an unknown precursor or a missing sub-score are skipped. Writes
    `scored_peakgroups` partitioned by run.
    """
    scored_df = peakgroups.with_run_qvalues(
        _score_with_stored_model(Experiment.of(spark, data), model_id)
    )
    return OutputStore(spark, output_dir).write(
        "scored_peakgroups", scored_df, by="run_id"
    )


def best_peakgroups(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    model_id: str = "peakgroup",
) -> DataFrame:
    """Select the top-scoring peak group per run and precursor. Writes `best_peakgroups` partitioned by run."""
    best_df = peakgroups.select_best_peakgroups(
        _score_with_stored_model(Experiment.of(spark, data), model_id)
    )
    return OutputStore(spark, output_dir).write("best_peakgroups", best_df, by="run_id")


def peakgroup_pvalues(
    spark: SparkSession, data: ExperimentSource, *, model_id: str = "peakgroup"
) -> DataFrame:
    """Compute decoy-based p-values for target peak groups, and q-values corrected for the false target fraction (pi0)."""
    scored_df = stage(
        _score_with_stored_model(Experiment.of(spark, data), model_id).drop(
            "precursor_id"
        )
    )
    return with_pvalues(scored_df, ["run_id"]).drop("decoy")


def peptide_qvalues(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    model_id: str = "peakgroup",
) -> DataFrame:
    """Compute experiment-wide peptide q-values for FDR control. Writes `peptide_scores`."""
    experiment = Experiment.of(spark, data)
    peptides_df = peakgroups.infer_peptides(
        _score_with_stored_model(experiment, model_id), experiment
    )
    return OutputStore(spark, output_dir).write("peptide_scores", peptides_df)


def protein_qvalues(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    model_id: str = "peakgroup",
) -> DataFrame:
    """Compute experiment-wide protein q-values for FDR control. Writes `protein_scores`."""
    experiment = Experiment.of(spark, data)
    peptides_df = peakgroups.get_best_peptide_scores(
        _score_with_stored_model(experiment, model_id), experiment
    )
    return OutputStore(spark, output_dir).write(
        "protein_scores", peakgroups.infer_proteins(peptides_df, experiment)
    )


def propagate_qvalues(
    spark: SparkSession, data: ExperimentSource, output_dir: str | None = None
) -> DataFrame:
    """Join the imported peptide and protein q-values to the features, with one row per mapped protein.

    Left joins preserve every feature, leaving unmatched columns null. Writes `feature_qvalues`
    partitioned by run, overwriting any previous output.
    """
    experiment = Experiment.of(spark, data)
    scores = Scores.imported(experiment.imported_scores)
    library_df = (
        experiment.precursors.select("precursor_id", "peptide_id")
        .join(scores.peptides, "peptide_id", "left")
        .join(experiment.peptide_protein_mapping.distinct(), "peptide_id", "left")
        .join(scores.proteins, "protein_id", "left")
    )
    feature_qvalues_df = experiment.features.join(
        library_df, "precursor_id", "left"
    ).select(
        "run_id",
        "feature_id",
        "precursor_id",
        "peptide_id",
        "protein_id",
        "peptide_qvalue",
        "protein_qvalue",
    )
    return OutputStore(spark, output_dir).write(
        "feature_qvalues", feature_qvalues_df, by="run_id"
    )


def export_peakgroups(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Export the peak groups whose imported scores pass the run, peptide and protein cutoffs.

    Writes `peakgroup_export` as one TSV table per run.
    """
    passing_df = stage_imported_peakgroups(Experiment.of(spark, data), cutoffs)
    OutputStore(spark, output_dir).export(
        "peakgroup_export", passing_df, by="run_id", order=EXPORT_ORDER
    )
    return passing_df


def stage_imported_peakgroups(experiment: Experiment, cutoffs: Cutoffs) -> DataFrame:
    """Apply `filter_passing_peakgroups` using the imported scores and stage the result."""
    return stage(
        peakgroups.filter_passing_peakgroups(
            experiment, Scores.imported(experiment.imported_scores), cutoffs
        )
    )


def _score_with_stored_model(experiment: Experiment, model_id: str) -> DataFrame:
    return peakgroups.score_features(
        experiment.features, experiment.precursors, experiment.peakgroup_model(model_id)
    )
