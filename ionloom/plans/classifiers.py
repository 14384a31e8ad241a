"""Jobs that inspect the classifier inputs and evaluate classifiers on the labelled fragments.

These jobs do not require imported scores. The inputs are all `var_*` fragment columns plus `rt_length`.
A row is *complete* if none of its inputs is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import sigmoid
from ionloom.operators import evaluation
from ionloom.operators.cross_validation import with_out_of_fold_probability
from ionloom.operators.fdr import with_qvalues
from ionloom.operators.fragments import build_classifier_rows, get_complete_rows
from ionloom.operators.label_noise import compute_confident_joint, rank_label_issues
from ionloom.operators.profiling import compute_input_quantiles, zero_counts
from ionloom.operators.scaling import scaler_table
from ionloom.operators.scoring import (
    Scorer,
    apply_scorer,
    median_ensemble_score,
    unpivot_model_scores,
    get_score_columns,
    compute_training_scores,
)
from ionloom.schemas import CLASSIFIER_IDS, FRAGMENT_KEY, get_classifier_inputs
from ionloom.settings import Refit
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.staging import stage


def prepare_features(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Derive the classifier inputs and the target label of every fragment."""
    return build_classifier_rows(Experiment.of(spark, data))


def zero_column_audit(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Flag input and label columns that are all zero within a run, which makes that run's scores unreliable."""
    return zero_counts(build_classifier_rows(Experiment.of(spark, data)))


def subscore_quantiles_approx(
    spark: SparkSession, data: ExperimentSource, *, rank_error: float = 0.005
) -> DataFrame:
    """Compute approximate quantiles of each input by run and label, to detect runs that a scaler fits poorly."""
    return compute_input_quantiles(
        build_classifier_rows(Experiment.of(spark, data)), rank_error
    )


def fit_scaler(
    spark: SparkSession, data: ExperimentSource, output_dir: str | None = None
) -> DataFrame:
    """Fit the standard scaler to all complete rows. Writes `scaler`."""
    complete_df = get_complete_rows(Experiment.of(spark, data))
    return OutputStore(spark, output_dir).write(
        "scaler", scaler_table(complete_df, get_classifier_inputs(complete_df.columns))
    )


def standardize_features(
    spark: SparkSession, data: ExperimentSource, *, scaler_id: str = "baseline"
) -> DataFrame:
    """Standardize the classifier inputs of the complete rows with a stored model's scaler."""
    experiment = Experiment.of(spark, data)
    scaler = experiment.classifier(scaler_id).scaler
    return get_complete_rows(experiment).select(
        *FRAGMENT_KEY, *scaler.standardized(), "target"
    )


def decision_scores(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_ids: Sequence[str] = CLASSIFIER_IDS,
) -> DataFrame:
    """Score every complete row with each stored classifier; a positive score predicts a target."""
    experiment = Experiment.of(spark, data)
    models = experiment.classifiers(model_ids)
    scores_df = unpivot_model_scores(
        compute_training_scores(experiment, get_score_columns(models)), models, "score"
    )
    return scores_df.select(
        "model_id",
        *FRAGMENT_KEY,
        "target",
        "score",
        evaluation.prediction().alias("predicted"),
    )


def classifier_metrics(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_ids: Sequence[str] = CLASSIFIER_IDS,
) -> DataFrame:
    """Report each classifier's confusion matrix, accuracy, precision, recall, F1 and hard-label AUC."""
    return evaluation.prediction_metrics(
        decision_scores(spark, data, model_ids=model_ids), ["model_id"]
    )


def roc_curve(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_ids: Sequence[str] = CLASSIFIER_IDS,
) -> DataFrame:
    """Compute each classifier's full ROC and precision-recall curves."""
    return evaluation.roc_points(
        decision_scores(spark, data, model_ids=model_ids), ["model_id"]
    )


def roc_auc_by_run(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_ids: Sequence[str] = CLASSIFIER_IDS,
) -> DataFrame:
    """Compute each classifier's exact ROC AUC per run, plus an overall row with a null `run_id`."""
    scores_df = _stage_model_scores(Experiment.of(spark, data), model_ids)
    overall_auc_df = evaluation.roc_area(scores_df, ["model_id"])
    return evaluation.roc_area(scores_df, ["model_id", "run_id"]).unionByName(
        overall_auc_df, allowMissingColumns=True
    )


def precision_threshold(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_ids: Sequence[str] = CLASSIFIER_IDS,
    min_precision: float = 0.9,
) -> DataFrame:
    """Find each classifier's lowest score threshold that reaches `min_precision`, and the recall at that threshold."""
    scores_df = _stage_model_scores(Experiment.of(spark, data), model_ids)
    return evaluation.precision_tradeoff(scores_df, ["model_id"], min_precision)


def confident_joint(
    spark: SparkSession, data: ExperimentSource, *, model_id: str = "baseline"
) -> DataFrame:
    """Estimate each run's label noise by cross-tabulating given labels and confidently inferred labels."""
    return compute_confident_joint(
        _stage_probabilities(Experiment.of(spark, data), model_id), ["run_id"]
    )


def label_issues(
    spark: SparkSession, data: ExperimentSource, *, model_id: str = "baseline"
) -> DataFrame:
    """List the fragments that are probably mislabelled, mostly targets that resemble decoys."""
    return rank_label_issues(_stage_probabilities(Experiment.of(spark, data), model_id))


def custom_scorer(
    spark: SparkSession, data: ExperimentSource, *, scorer: Scorer | None = None
) -> DataFrame:
    """Score fragments with a custom model (see `apply_scorer`) and compute q-values within each run.

    Defaults to an ensemble that takes the median score of the four stored classifiers.
    """
    experiment = Experiment.of(spark, data)
    scorer = (
        median_ensemble_score(experiment.classifiers(CLASSIFIER_IDS).values())
        if scorer is None
        else scorer
    )
    scored_df = stage(
        apply_scorer(build_classifier_rows(experiment), scorer).select(
            *FRAGMENT_KEY, "target", "score"
        )
    )
    return with_qvalues(scored_df, ["run_id"], counts=evaluation.label_counts())


def cv_probability(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    scaler_id: str = "baseline",
    refit: Refit = Refit(),
) -> DataFrame:
    """Score complete rows with out-of-fold probabilities from a classifier refitted per run.

    Only the scaler of the stored model `scaler_id` is used. Q-values are computed within each run.
    """
    experiment = Experiment.of(spark, data)
    scaler = experiment.classifier(scaler_id).scaler
    out_of_fold_df = with_out_of_fold_probability(
        stage(get_complete_rows(experiment)), ["run_id"], scaler, refit
    )
    probabilities_df = stage(
        out_of_fold_df.drop(*get_classifier_inputs(out_of_fold_df.columns), "converged")
    )
    return with_qvalues(
        probabilities_df, ["run_id"], "probability", counts=evaluation.label_counts()
    )


def _stage_model_scores(experiment: Experiment, model_ids: Sequence[str]) -> DataFrame:
    models = experiment.classifiers(model_ids)
    scores_df = stage(
        compute_training_scores(experiment, get_score_columns(models)).drop(
            "feature_id", "transition_id"
        )
    )
    return unpivot_model_scores(scores_df, models, "score")


def _stage_probabilities(experiment: Experiment, model_id: str) -> DataFrame:
    scores_df = compute_training_scores(
        experiment, {"score": experiment.classifier(model_id)}
    )
    return stage(
        scores_df.select(
            *FRAGMENT_KEY, "target", sigmoid(F.col("score")).alias("probability")
        )
    )
