import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from ionloom.operators.label_noise import compute_confident_joint
from ionloom.operators.profiling import QUANTILES, warn_about_zero_inputs
from ionloom.plans import classifiers
from ionloom.plans.classifiers_sql import CLASSIFIER_ROWS
from ionloom.schemas import CLASSIFIER_INPUTS
from ionloom.staging import create_local_df
from tests import brute_force
from tests.comparison import run_sql

LABELLED_SCHEMA = {"model_id": "string", "score": "double", "target": "int"}
WORKED_EXAMPLE = [
    ("m", score - 5.5, target)
    for score, target in zip([9, 8, 7, 6, 5, 5, 4, 3], [1, 1, 0, 1, 1, 0, 1, 0])
]


def test_confident_joint_never_infers_empty_class_and_counts_ties_at_threshold(spark):
    df = create_local_df(
        spark,
        [("a", 1, 0.1)] * 3,
        {"run_id": "string", "target": "int", "probability": "double"},
    )
    actual = {
        (row.given_label, row.inferred_label): tuple(row)[3:]
        for row in compute_confident_joint(df, ["run_id"]).collect()
    }
    assert actual == {
        (0, 0): (0, None),
        (0, 1): (0, 0.1),
        (1, 0): (0, None),
        (1, 1): (3, 0.1),
    }


def test_warns_only_for_all_zero_inputs_without_missing_values(
    spark, sample_data, caplog
):
    with caplog.at_level(logging.WARNING, "ionloom"):
        warn_about_zero_inputs(classifiers.prepare_features(spark, sample_data))
    (message,) = caplog.messages
    assert (
        "old_export" in message
        and "var_isotope_overlap_score" in message
        and "var_mi_ratio_score" not in message
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, awkward_data):
    rows = run_sql(CLASSIFIER_ROWS, awkward_data).to_pandas()
    values = rows.melt(
        ["run_id", "target"], list(CLASSIFIER_INPUTS), "feature"
    ).dropna()
    groups = {
        key: np.sort(group.value)
        for key, group in values.groupby(["run_id", "target", "feature"])
    }
    actual = classifiers.subscore_quantiles_approx(spark, awkward_data).collect()
    assert len(actual) == len(groups)
    for row in actual:
        sorted_values = groups[row.run_id, row.target, row.feature]
        assert row.n_values == len(sorted_values)
        for name, quantile in QUANTILES.items():
            ranks = 1 + np.flatnonzero(sorted_values == row[name])
            assert np.abs(
                ranks - quantile * len(sorted_values)
            ).min() <= 1 + 0.005 * len(sorted_values)


@pytest.mark.parametrize("kind", ["column", "pandas", "mllib"])
def test_custom_scorer_accepts_column_pandas_udf_and_mllib_model(
    spark, tiny_data, kind
):
    features_df = classifiers.prepare_features(spark, tiny_data)

    def multiply_non_null_inputs(*inputs: pd.Series) -> pd.Series:
        assert not any(values.hasnans for values in inputs)
        return inputs[4] * inputs[5]

    def fit_decision_tree():
        assembler = VectorAssembler(
            inputCols=list(CLASSIFIER_INPUTS), outputCol="features"
        )
        training_df = assembler.transform(features_df.where("is_complete"))
        return DecisionTreeClassifier(labelCol="target", maxDepth=3).fit(training_df)

    scorer_factories = {
        "column": lambda: F.col("var_xcorr_shape") * F.col("var_log_sn_score"),
        "pandas": lambda: F.pandas_udf(multiply_non_null_inputs, "double"),
        "mllib": fit_decision_tree,
    }
    actual = (
        classifiers.custom_scorer(spark, tiny_data, scorer=scorer_factories[kind]())
        .toPandas()
        .merge(features_df.toPandas())
    )
    assert len(actual) == features_df.count()
    assert actual.score.notna().equals(actual.is_complete)
    assert (
        brute_force.roc_area(actual.score.dropna(), actual.target[actual.is_complete])
        > 0.6
    )
    np.testing.assert_allclose(
        actual.qvalue,
        brute_force.compute_qvalues_by_run(actual, actual.score, 1 - actual.target),
    )


def test_per_run_cv_probabilities_are_calibrated_and_discriminative(spark, sample_data):
    rows = run_sql(CLASSIFIER_ROWS, sample_data).to_pandas().query("is_complete")
    actual = classifiers.cv_probability(spark, sample_data).toPandas().merge(rows)
    assert len(actual) == len(rows)
    assert actual.probability.isna().equals(actual.run_id == "targets_only")
    np.testing.assert_allclose(
        actual.qvalue,
        brute_force.compute_qvalues_by_run(
            actual, actual.probability, 1 - actual.target
        ),
    )

    actual["stored"] = brute_force.compute_linear_scores(
        actual, brute_force.read_stored_model(sample_data, "baseline")
    )
    runs = [
        run
        for _, run in actual.groupby("run_id")
        if min(run.target.sum(), (1 - run.target).sum()) >= 200
    ]
    for run in runs:
        assert run.fold.mean() == pytest.approx(0.5, abs=0.1)
        assert run.probability.mean() == pytest.approx(run.target.mean(), abs=0.1)
    auc_drops = [
        brute_force.roc_area(run.stored, run.target)
        - brute_force.roc_area(run.probability, run.target)
        for run in runs
    ]
    assert np.mean(auc_drops) <= 0.03
