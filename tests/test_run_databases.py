"""Tests for the SQLite data source, ingestion restarts, and sub-score discovery by name. All files are synthetic."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from ionloom.plans import peakgroups
from ionloom.settings import Learning
from ionloom.sources.experiment import Experiment
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.test_ingest import make_feature_table, make_fragment_table, write_database


def test_training_and_scoring_use_subscores_common_to_all_files(
    spark, tiny_data, tmp_path
):
    rng = np.random.default_rng(0)
    runs_dir = tmp_path / "runs"
    out_dir = str(tmp_path / "out")
    runs_dir.mkdir()
    for run, ids in (("a", range(1500)), ("b", range(1500, 3000))):
        noise = {
            name: rng.normal(size=len(ids)).tolist()
            for name in ("VAR_XCORR_SHAPE", "VAR_NINTH")
        }
        write_database(
            runs_dir / f"{run}.osw",
            FEATURE=make_feature_table(*ids) | {"PRECURSOR_ID": ids},
            FEATURE_TRANSITION=make_fragment_table(),
            FEATURE_MS1={
                "FEATURE_ID": ids,
                "VAR_NINTH": [rng.normal(6 * (n % 4 == 0)) for n in ids],
            },
            FEATURE_MS2={
                "FEATURE_ID": ids,
                "VAR_EMPTY": [None] * len(ids),
                f"VAR_ONLY_{run}": ids,
            }
            | noise,
        )
    library = Experiment(
        spark,
        precursors=spark.range(3000).selectExpr(
            "id AS precursor_id", "int(id % 2) AS decoy"
        ),
    )
    result_df = peakgroups.ms1ms2_scoring_workflow(
        spark, str(runs_dir), library, out_dir, learning=Learning(max_iterations=2)
    )

    scored = pd.read_parquet(f"{out_dir}/scored_peakgroups.parquet")
    model = brute_force.read_stored_model(out_dir, "peakgroup")
    assert sorted(model.feature) == [
        "var_ms1_ninth",
        "var_ms2_ninth",
        "var_ms2_xcorr_shape",
    ]
    assert result_df.groupBy("n_inputs").count().collect() == [(3, 3000)]
    np.testing.assert_allclose(
        scored.score, brute_force.compute_linear_scores(scored, model)
    )
    np.testing.assert_allclose(
        scored.qvalue,
        brute_force.compute_qvalues_by_run(scored, scored.score, scored.decoy),
    )
    assert brute_force.count_accepted_targets(scored, scored.score) > 700
    assert pd.read_parquet(f"{out_dir}/empty_subscores.parquet").subscore.tolist() == [
        "var_ms2_empty"
    ]
    assert set(pd.read_parquet(f"{out_dir}/subscore_issues.parquet").subscore) == {
        "var_only_a",
        "var_only_b",
    }

    ingested = Experiment(spark, out_dir, precursors=library.precursors)
    assert_same_rows(
        peakgroups.score_peakgroups(spark, ingested), result_df.drop("n_inputs")
    )
    with pytest.raises(ValueError, match="inputs that the data lacks.*var_ms1_ninth"):
        peakgroups.score_peakgroups(
            spark, ingested.with_tables(features=Experiment(spark, tiny_data).features)
        )
