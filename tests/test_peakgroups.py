import math

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ionloom.operators.alignment import match_across_runs, fit_rt_mappings
from ionloom.operators.peakgroups import subsample
from ionloom.plans import alignment, fragments, peakgroups, reports
from ionloom.plans.library_sql import IMPORTED_SCORES
from ionloom.schemas import PEAKGROUP_SUBSCORES
from ionloom.settings import Learning
from ionloom.sources.experiment import Experiment
from ionloom.staging import create_local_df
from tests import brute_force
from tests.comparison import assert_same_rows, read_text_table, run_sql

PASSING_FEATURES_SCHEMA = {
    "run_id": "string",
    "precursor_id": "bigint",
    "rt": "double",
    "qvalue": "double",
    "feature_id": "bigint",
    "decoy": "int",
    "score": "double",
    "intensity": "double",
}


def make_passing_features_df(spark, records):
    return create_local_df(
        spark,
        [(*record, i, 0, 1.0, 100.0) for i, record in enumerate(records)],
        PASSING_FEATURES_SCHEMA,
    )


def test_subsample_keeps_whole_precursors_at_expected_fraction(spark, sample_data):
    features = pd.read_parquet(f"{sample_data}/features.parquet")
    sample = peakgroups.subsample_runs(spark, sample_data).toPandas()
    sampled_keys = sample[["run_id", "precursor_id"]].drop_duplicates()
    assert sorted(sample.feature_id) == sorted(features.merge(sampled_keys).feature_id)
    for run_id, n in features.groupby("run_id").precursor_id.nunique().items():
        assert abs(
            (sampled_keys.run_id == run_id).sum() - 0.1 * n
        ) <= 1 + 1.5 * math.sqrt(n)


def test_subsample_depends_on_seed_but_not_on_other_runs(spark, sample_data):
    features_df = Experiment(spark, sample_data).features
    run_df = features_df.where("run_id = 'pool_deep'").repartition(3)
    assert_same_rows(
        subsample(run_df, 0.1, 0),
        subsample(features_df, 0.1, 0).where("run_id = 'pool_deep'"),
    )
    assert not subsample(run_df, 0.1, 1).exceptAll(subsample(run_df, 0.1, 0)).isEmpty()


def test_trained_model_yield_is_comparable_to_stored_model(
    spark, sample_data, tmp_path
):
    model = peakgroups.learn_peakgroup_model(
        spark, sample_data, str(tmp_path)
    ).toPandas()
    features = run_sql(
        "FROM features JOIN precursors USING (precursor_id)", sample_data
    ).to_pandas()
    features = features.dropna(subset=list(PEAKGROUP_SUBSCORES))
    trained_yield, stored_yield = (
        brute_force.count_accepted_targets(
            features, brute_force.compute_linear_scores(features, weights)
        )
        for weights in (model, brute_force.read_stored_model(sample_data, "peakgroup"))
    )
    assert trained_yield >= 0.9 * stored_yield

    assert_same_rows(
        brute_force.read_stored_model(str(tmp_path), "peakgroup").drop(
            columns="model_id"
        ),
        model,
    )
    progress = pd.read_parquet(tmp_path / "learning_progress.parquet")
    assert (
        1 < progress.iteration.max() <= Learning().max_iterations
        and (progress.n_confident > 0).all()
    )


def test_training_is_deterministic_after_repartitioning(spark, tiny_data):
    experiment = Experiment(spark, tiny_data)
    learning = Learning(ratio=0.5, max_iterations=2)
    repartitioned = experiment.with_tables(features=experiment.features.repartition(4))
    assert_same_rows(
        *(
            peakgroups.learn_peakgroup_model(spark, data, learning=learning)
            for data in (experiment, repartitioned)
        )
    )


def test_pooling_accepts_reduced_runs_and_quarantines_unknown_precursors(
    spark, tiny_data, tmp_path
):
    schema = {"run_id": "string", "precursor_id": "bigint", "decoy": "int"}
    reduced_df = create_local_df(
        spark, [("a", 0, 0), ("a", -1, 0), ("a", -1, 0)], schema
    )
    (summary,) = peakgroups.pool_runs(
        spark, tiny_data, str(tmp_path), features=reduced_df
    ).collect()
    assert (
        summary.n_features,
        summary.n_unknown,
        summary.n_precursors,
        summary.n_unknown_precursors,
    ) == (3, 2, 1, 1)
    assert pd.read_parquet(
        tmp_path / "pooled_features.parquet"
    ).precursor_id.tolist() == [0]
    assert pd.read_parquet(
        tmp_path / "unknown_features.parquet"
    ).precursor_id.tolist() == [-1, -1]


@pytest.mark.parametrize(
    ("level", "column"), [("peakgroup", "qvalue"), ("protein", "score")]
)
def test_flattening_fails_on_conflicting_score_rows(spark, tiny_data, level, column):
    experiment = Experiment(spark, tiny_data)
    conflicting_df = experiment.imported_scores.where(
        F.col("score_level") == level
    ).withColumn(column, F.lit(0.987))
    with pytest.raises(PySparkException, match=f"two different {level} score rows"):
        fragments.fragment_table(
            spark,
            experiment.with_tables(
                imported_scores=experiment.imported_scores.union(conflicting_df)
            ),
        )


def test_rerunning_propagation_overwrites_previous_qvalues(spark, tiny_data, tmp_path):
    experiment = Experiment(spark, tiny_data)
    n_rows = peakgroups.propagate_qvalues(spark, experiment, str(tmp_path)).count()
    rescored = experiment.with_tables(
        imported_scores=experiment.imported_scores.withColumn("qvalue", F.lit(0.5))
    )
    updated = peakgroups.propagate_qvalues(spark, rescored, str(tmp_path)).toPandas()
    assert len(updated) == n_rows and set(updated.peptide_qvalue.dropna()) == {0.5}


def test_rt_mapping_recovers_simulated_drift_and_is_identity_for_single_anchor(spark):
    base = [("base", i, 100.0 * i, 0.001) for i in range(5)]
    drifted = [("drifted", i, (100.0 * i - 20) / 1.25, 0.001) for i in range(4)]
    mappings = fit_rt_mappings(
        make_passing_features_df(spark, [*base, *drifted, ("sparse", 1, 5.0, 0.001)])
    ).collect()
    assert {row.run_id: tuple(row)[1:] for row in mappings} == {
        "base": ("base", 5, 1.0, 0.0, False),
        "drifted": ("base", 4, pytest.approx(1.25), pytest.approx(20.0), True),
        "sparse": ("base", 1, 1.0, 0.0, False),
    }


def test_matching_skips_better_peak_group_outside_rt_tolerance(spark):
    groups_df = make_passing_features_df(
        spark,
        [
            ("a", 1, 100.0, 0.0),
            ("b", 1, 130.5, 0.001),
            ("b", 1, 130.0, 0.009),
            ("c", 1, 500.0, 0.001),
        ],
    )
    matched = match_across_runs(
        groups_df, fit_rt_mappings(groups_df), max_rt_difference=30.0
    ).collect()
    assert sorted((row.run_id, row.rt, row.is_seed) for row in matched) == [
        ("a", 100.0, True),
        ("b", 130.0, False),
    ]


def test_aligned_matrix_contains_matched_intensities(spark, tiny_data, tmp_path):
    matched = alignment.match_peakgroups(spark, tiny_data, str(tmp_path)).toPandas()
    cells = (
        read_text_table(tmp_path / "aligned_matrix.tsv")
        .melt(["Precursor", "Decoy", "RT"])
        .query("value != ''")
    )
    measured = matched.dropna(subset="intensity")
    assert sorted(
        zip(cells.variable, cells.Precursor.map(int), cells.value.map(float))
    ) == sorted(zip(measured.run_id, measured.precursor_id, measured.intensity))
    assert len(read_text_table(tmp_path / "aligned_peakgroups.tsv")) == len(matched)


def test_identification_growth_is_close_to_exact_counts(spark, awkward_data):
    query = f"""
        SELECT DISTINCT run_id, precursor_id, decoy
        FROM features JOIN precursors USING (precursor_id) JOIN ({IMPORTED_SCORES}) USING (feature_id)
        WHERE qvalue < 1e-2"""
    identified = run_sql(query, awkward_data).to_pandas()
    growth = (
        reports.identification_growth_approx(spark, awkward_data)
        .orderBy("run_no")
        .collect()
    )
    runs = sorted(set(pd.read_parquet(f"{awkward_data}/features.parquet").run_id))
    assert [(row.run_no, row.run_id) for row in growth] == list(
        enumerate(runs, start=1)
    )
    for row in growth:
        assert (
            row.n_targets
            == ((identified.run_id == row.run_id) & (identified.decoy == 0)).sum()
        )
        for decoy, estimate in enumerate(
            [row.cumulative_targets, row.cumulative_decoys]
        ):
            exact = identified[
                (identified.run_id <= row.run_id) & (identified.decoy == decoy)
            ].precursor_id.nunique()
            assert estimate == pytest.approx(exact, rel=0.05, abs=min(exact, 2))
