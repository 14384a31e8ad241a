import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from ionloom.functions.linear import Scaler
from ionloom.functions.newton import RIDGE_PENALTY
from ionloom.operators.cross_validation import with_out_of_fold_probability
from ionloom.plans.classifiers_sql import CLASSIFIER_ROWS, PRECISION_THRESHOLDS
from ionloom.schemas import CLASSIFIER_INPUTS
from ionloom.settings import Refit
from ionloom.staging import stage
from tests import brute_force
from tests.comparison import run_sql

IDENTITY_SCALER = Scaler({"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 1.0})


@pytest.fixture(scope="module")
def complete(sample_data) -> pd.DataFrame:
    complete_pdf = (
        run_sql(CLASSIFIER_ROWS, sample_data).to_pandas().query("is_complete")
    )
    return complete_pdf.assign(
        stored=brute_force.compute_linear_scores(
            complete_pdf, brute_force.read_stored_model(sample_data, "baseline")
        )
    )


@pytest.fixture(scope="module")
def noisy_labels(spark):
    """Synthetic rows where `x` predicts the true class and 20% of the targets are mislabelled decoys."""
    return stage(
        spark.range(0, 3000, numPartitions=3).selectExpr(
            "id AS feature_id",
            "0L AS transition_id",
            "if(id < 2500, 'large', 'small') AS run_id",
            "int(id % 2) AS target",
            "id % 10 = 1 AS is_wrong",
            "randn(1) + if(id % 2 = 1 AND id % 10 <> 1, 5, 0) AS x",
            "randn(2) AS y",
        )
    )


def assert_auc_not_below_baseline(
    model: pd.DataFrame, complete_pdf: pd.DataFrame
) -> None:
    auc = brute_force.roc_area(
        brute_force.compute_linear_scores(complete_pdf, model), complete_pdf.target
    )
    assert auc >= brute_force.roc_area(complete_pdf.stored, complete_pdf.target) - 0.01


def assert_scaler_matches_data(model: pd.DataFrame, training_pdf: pd.DataFrame) -> None:
    assert sorted(model.feature) == sorted(CLASSIFIER_INPUTS)
    np.testing.assert_allclose(model["mean"], training_pdf[model.feature].mean())
    np.testing.assert_allclose(model.scale, training_pdf[model.feature].std(ddof=0))


@pytest.mark.parametrize("n_folds", [2, 3])
def test_out_of_fold_probabilities_match_mllib_trained_on_other_folds(
    noisy_labels, n_folds
):
    refitted_df = with_out_of_fold_probability(
        noisy_labels, ["run_id"], IDENTITY_SCALER, Refit(n_folds=n_folds)
    )
    run_df = refitted_df.where("run_id = 'small'").withColumn(
        "features", array_to_vector(F.array("x", "y"))
    )
    training_df = run_df.where("fold <> 0")
    options = {
        "regParam": RIDGE_PENALTY / training_df.count(),
        "standardization": False,
        "tol": 1e-12,
    }
    model = LogisticRegression(
        labelCol="target", probabilityCol="expected", **options
    ).fit(training_df)
    held_out_df = model.transform(run_df.where("fold = 0")).select(
        "probability", vector_to_array(F.col("expected"))[1]
    )
    np.testing.assert_allclose(*held_out_df.toPandas().to_numpy().T, atol=1e-5)
