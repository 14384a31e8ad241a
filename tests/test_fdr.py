import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ionloom.operators.binned_fdr import with_approximate_qvalues, with_smoothed_qvalues
from ionloom.operators.fdr import get_class_counts, with_pvalues, with_qvalues
from ionloom.operators.fdr_correction import compute_corrected_yield
from ionloom.operators.fragment_scoring import with_fragment_qvalues
from ionloom.plans import fragments
from ionloom.settings import Estimator
from ionloom.staging import create_local_df, stage
from tests import brute_force

SCORED_SCHEMA = {"run_id": "string", "score": "double", "decoy": "int"}
WORKED_EXAMPLE = [
    ("a", float(score), decoy)
    for score, decoy in zip([9, 8, 7, 6, 5, 5, 4, 3], [0, 0, 1, 0, 0, 1, 0, 1])
]


@pytest.fixture(scope="module")
def simulated_runs(spark):
    """Return five synthetic runs: typical, extreme outlier, constant score, tiny, and no decoys."""
    rng = np.random.default_rng(0)

    def make_run(name: str, n: int, decoy_fraction: float = 0.5) -> pd.DataFrame:
        decoy = (rng.random(n) < decoy_fraction).astype("int32")
        is_true = (decoy == 0) & (rng.random(n) < 0.5)
        return pd.DataFrame(
            {
                "run_id": name,
                "score": rng.normal(size=n) + 4 * is_true,
                "decoy": decoy,
                "is_true": is_true,
            }
        )

    outlier = make_run("outlier", 2000)
    constant = make_run("level", 200).assign(score=1.5)
    tiny = make_run("tiny", 5)
    outlier.loc[0, "score"], tiny.loc[0, "score"] = 1e12, None
    runs = pd.concat(
        [
            make_run("plain", 12_000),
            outlier,
            constant,
            tiny,
            make_run("no decoys", 100, 0.0),
        ]
    )
    return stage(spark.createDataFrame(runs).replace(float("nan"), None))


def assert_qvalues_monotonic(
    pdf: pd.DataFrame, score_col: str, qvalue_col: str
) -> None:
    assert pdf[qvalue_col].isna().equals(pdf[score_col].isna())
    assert pdf[qvalue_col].dropna().between(0, 1).all()
    for _, run in pdf.dropna(subset=score_col).groupby("run_id"):
        assert run.sort_values(score_col)[qvalue_col].is_monotonic_decreasing
        assert (run.groupby(score_col)[qvalue_col].nunique() == 1).all()


def assert_within_bound(estimate: pd.Series, exact: pd.Series) -> None:
    assert not ((estimate - exact).abs() > np.maximum(0.001, 0.05 * exact)).any()


def test_qvalues_match_worked_example(spark, any_task_size):
    actual = (
        with_qvalues(create_local_df(spark, WORKED_EXAMPLE, SCORED_SCHEMA), ["run_id"])
        .orderBy("score")
        .collect()
    )
    assert [row.qvalue for row in reversed(actual)] == [
        0,
        0,
        1 / 3,
        1 / 3,
        2 / 5,
        2 / 5,
        2 / 5,
        3 / 5,
    ]


def test_single_class_runs_get_qvalue_zero_or_one(spark):
    df = create_local_df(
        spark,
        [
            ("targets", 1.0, 0),
            ("targets", 2.0, 0),
            ("decoys", 1.0, 1),
            ("decoys", 2.0, 1),
        ],
        SCORED_SCHEMA,
    )
    actual = {
        (row.run_id, row.qvalue) for row in with_qvalues(df, ["run_id"]).collect()
    }
    assert actual == {("targets", 0), ("decoys", 1)}


def test_pvalues_match_worked_example(spark):
    df = create_local_df(
        spark,
        [*WORKED_EXAMPLE, ("no decoys", 0.0, 0), ("no targets", 0.0, 1)],
        SCORED_SCHEMA,
    )
    *actual, untested = (
        with_pvalues(df, ["run_id"]).orderBy("score", ascending=False).collect()
    )
    assert [row.pvalue for row in actual] == [0.25, 0.25, 0.5, 0.75, 0.75]
    assert {row.pi0 for row in actual} == {0.8}
    assert [row.qvalue for row in actual] == pytest.approx([0.5, 0.5, 0.6, 0.6, 0.6])
    assert (untested.run_id, untested.pvalue, untested.pi0, untested.qvalue) == (
        "no decoys",
        None,
        None,
        None,
    )


@pytest.mark.parametrize("n_bins", [16, 2048])
def test_approximate_qvalues_are_within_error_bound(simulated_runs, n_bins):
    actual = with_approximate_qvalues(
        simulated_runs, ["run_id"], n_bins=n_bins
    ).toPandas()
    assert len(actual) == simulated_runs.count()
    assert_qvalues_monotonic(actual, "score", "approx_qvalue")
    assert_within_bound(
        actual.approx_qvalue,
        brute_force.compute_qvalues_by_run(actual, actual.score, actual.decoy),
    )


def test_smoothed_qvalues_control_true_fdr(simulated_runs):
    actual = with_smoothed_qvalues(simulated_runs, ["run_id"]).toPandas()
    assert len(actual) == simulated_runs.count()
    assert_qvalues_monotonic(actual, "score", "smoothed_qvalue")
    assert (actual[actual.run_id == "no decoys"].smoothed_qvalue == 0).all()
    accepted = actual[
        (actual.run_id == "plain")
        & (actual.decoy == 0)
        & (actual.smoothed_qvalue < 0.05)
    ]
    # There are as many decoys as targets, but only half the targets are false, so the estimate is twice the true FDR.
    assert 1 - accepted.is_true.mean() == pytest.approx(0.05 / 2, abs=0.0075)


@pytest.mark.parametrize("wild", [1e4, 1e12, -1e12])
def test_smoothed_yield_is_robust_to_single_outlier(simulated_runs, wild):
    run_df = simulated_runs.where("run_id = 'outlier'").replace(1e12, wild, "score")
    actual = with_smoothed_qvalues(run_df, ["run_id"]).toPandas()
    n_smoothed = ((actual.smoothed_qvalue < 0.01) & (actual.decoy == 0)).sum()
    assert n_smoothed == pytest.approx(
        brute_force.count_accepted_targets(actual, actual.score), rel=0.1
    )


def test_weights_decoys_by_pi0_and_target_decoy_ratio(spark):
    df = create_local_df(spark, WORKED_EXAMPLE, SCORED_SCHEMA).selectExpr(
        "*", "1 AS n_proteins", "score AS fragment_score"
    )
    actual = (
        with_fragment_qvalues(df, Estimator(pi0=0.5, target_decoy_ratio=3))
        .orderBy(F.desc("score"))
        .collect()
    )
    assert [row.fragment_qvalue for row in actual] == pytest.approx(
        [0, 0, 0.5, 0.5, 0.6, 0.6, 0.6, 0.9]
    )
    # The cutoff is exclusive, so an FDR of exactly 0.6 is rejected.
    assert compute_corrected_yield(
        df, ["run_id"], get_class_counts(), 0.6, 0.5, 3
    ).collect() == [("a", 5, 3, 0.5, 5, 3, 6.0)]
