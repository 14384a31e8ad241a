"""Persistence for linear models, stored as one row per model and input feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.linear import LinearModel, Scaler
from ionloom.schemas import MODEL_WEIGHTS
from ionloom.sources.output import OutputStore
from ionloom.staging import create_local_df

MAX_MODEL_ROWS = 10_000


def find_models(
    weights: DataFrame, model_ids: Sequence[str], inputs: Sequence[str]
) -> dict[str, LinearModel]:
    """Load the models in `model_ids` that exist in `weights`. Raises if a model uses a column not in `inputs`."""
    rows = weights.filter(F.col("model_id").isin(*model_ids)).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(
            f"models {list(model_ids)} have more than {MAX_MODEL_ROWS} rows"
        )
    stored_ids = {row.model_id for row in rows}
    return {
        model_id: _build_linear_model(
            model_id, [row for row in rows if row.model_id == model_id], inputs
        )
        for model_id in stored_ids
    }


def _build_linear_model(
    model_id: str, rows: list[Row], inputs: Sequence[str]
) -> LinearModel:
    terms = {row.feature: row for row in rows}
    if missing_features := sorted(terms.keys() - set(inputs)):
        raise ValueError(
            f"model {model_id!r} names inputs that the data lacks: {missing_features}"
        )
    if len(set(rows)) > len(terms) or len({row.intercept for row in rows}) > 1:
        raise ValueError(f"model {model_id!r} has rows that contradict each other")
    # Use a fixed term order so that scores do not depend on the order of the stored rows.
    ordered_terms = [terms[feature] for feature in inputs if feature in terms]
    scaler = Scaler(
        {row.feature: row.mean for row in ordered_terms},
        {row.feature: row.scale for row in ordered_terms},
    )
    return LinearModel(
        scaler, {row.feature: row.weight for row in ordered_terms}, rows[0].intercept
    )


def build_model_weights_df(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Convert the models and their scalers to a DataFrame with the `model_weights` schema."""
    records = [
        (
            model_id,
            feature,
            model.scaler.means[feature],
            model.scaler.scales[feature],
            model.weights[feature],
            model.intercept,
        )
        for model_id, model in models.items()
        for feature in model.inputs
    ]
    return create_local_df(spark, records, MODEL_WEIGHTS)


def save_models(output: OutputStore, models: Mapping[str, LinearModel]) -> DataFrame:
    """Upsert the models into `model_weights` and return their rows. Other models are left unchanged."""
    return output.replace(
        "model_weights",
        build_model_weights_df(output.spark, models),
        list(models),
        by="model_id",
    )
