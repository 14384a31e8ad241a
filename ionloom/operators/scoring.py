"""Score fragments with classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import all_not_null, nan_to_null
from ionloom.functions.linear import LinearModel
from ionloom.operators.fragments import (
    select_feature_times,
    join_features,
    deduplicate_if_skewed,
)
from ionloom.schemas import (
    FEATURE_KEY,
    FRAGMENT_KEY,
    get_classifier_inputs,
    get_subscore_columns,
)
from ionloom.sources.experiment import Experiment, Model
from ionloom.staging import stage

Scorer = Column | Callable[..., Column] | Transformer


def compute_partial_scores(
    fragments: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Deduplicate fragments and add each linear model's score without the `rt_length` term, named by the model's key.

    Sub-scores are reduced to a single value at scan time, so later shuffles move only a fraction
    of each row. Tree models cannot be decomposed this way, so their columns are added later.
    Deduplication reuses the shuffle that `finalize_scores` needs anyway.
    """
    subscores = get_subscore_columns(fragments.columns)
    sums = {
        name: model.add_terms(subscores)
        for name, model in models.items()
        if isinstance(model, LinearModel)
    }
    return (
        deduplicate_if_skewed(fragments)
        .withColumns(sums)
        .repartition(*FEATURE_KEY)
        .dropDuplicates(list(FRAGMENT_KEY))
    )


def finalize_scores(
    partial_scores: DataFrame, features: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Join `compute_partial_scores` output to features with `rt_start` and `rt_end`, and add the `rt_length` term."""
    joined = join_features(
        partial_scores, features.withColumn("rt_length", F.expr("rt_end - rt_start"))
    )
    return joined.withColumns(
        {
            name: (
                model.add_terms(["rt_length"], to=name)
                if isinstance(model, LinearModel)
                else model.score()
            )
            for name, model in models.items()
        }
    )


def with_linear_score(
    df: DataFrame, model: LinearModel, subscores: Iterable[str], output_col: str
) -> DataFrame:
    """Score rows that already have `rt_start` and `rt_end`. The result is bit-identical to `finalize_scores`."""
    partial_scores = df.withColumns(
        {
            output_col: model.add_terms(subscores),
            "rt_length": F.expr("rt_end - rt_start"),
        }
    )
    return partial_scores.withColumn(
        output_col, model.add_terms(["rt_length"], to=output_col)
    ).drop("rt_length")


def get_score_columns(models: Mapping[str, Model]) -> dict[str, Model]:
    """Return the models keyed by safe column names, preserving their order."""
    return {f"_score{i}": model for i, model in enumerate(models.values())}


def unpivot_model_scores(
    df: DataFrame, models: Mapping[str, Model], output_col: str
) -> DataFrame:
    """Unpivot the columns named by `get_score_columns` into rows with `model_id` and the score in `output_col`."""
    score_cols = dict(zip(models, get_score_columns(models)))
    structs = [
        F.struct(F.lit(model_id).alias("model_id"), F.col(c).alias(output_col))
        for model_id, c in score_cols.items()
    ]
    return df.select("*", F.inline(F.array(*structs))).drop(*score_cols.values())


def compute_training_scores(
    experiment: Experiment, models: Mapping[str, Model]
) -> DataFrame:
    """Return the training fragments with no null sub-scores, with their `target` label and a score column per model."""
    labels = experiment.precursors.selectExpr("precursor_id", "1 - decoy AS target")
    fragments = compute_partial_scores(
        experiment.feature_transitions.where(all_not_null(experiment.subscores)), models
    )
    scored = finalize_scores(
        fragments,
        select_feature_times(experiment.features).join(labels, "precursor_id"),
        models,
    )
    return scored.select(*FRAGMENT_KEY, "target", *models)


def apply_scorer(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add a `score` column from the classifier inputs. Rows with a null input skip the scorer and get a null score.

    A scorer is a column expression over the inputs, a function of the input columns (such as a pandas
    UDF), or an MLlib classification model that reads `features`. `df` is evaluated only once.
    """
    input_cols = get_classifier_inputs(df.columns)
    is_complete = all_not_null(input_cols)
    if isinstance(scorer, Column):
        return nan_to_null(
            df.withColumn("score", F.when(is_complete, scorer.cast("double"))),
            ["score"],
        )
    df = stage(df)
    complete_df = df.where(is_complete)
    if isinstance(scorer, Transformer):
        predictions = scorer.transform(
            complete_df.withColumn("features", array_to_vector(F.array(*input_cols)))
        )
        class_scores = F.col(
            "probability" if "probability" in predictions.columns else "rawPrediction"
        )
        scored = predictions.select(
            *df.columns, vector_to_array(class_scores)[1].alias("score")
        )
    else:
        scored = complete_df.withColumn(
            "score", scorer(*map(F.col, input_cols)).cast("double")
        )
    return nan_to_null(scored, ["score"]).unionByName(
        df.where(~is_complete), allowMissingColumns=True
    )


def median_ensemble_score(models: Iterable[Model]) -> Column:
    """Return the median of the models' scores, a non-linear scorer that is robust to a single outlier model."""
    scores = [model.score() for model in models]
    middle = F.slice(
        F.sort_array(F.array(*scores)), (len(scores) + 1) // 2, 2 - len(scores) % 2
    )
    return (F.array_min(middle) + F.array_max(middle)) / 2
