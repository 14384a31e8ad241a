"""Tests for the physical plan properties that determine how jobs scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ionloom.operators.confidence import (
    FragmentEvidence,
    stage_identified_links,
    build_narrow_fragments,
)
from ionloom.operators.fragment_scoring import ScoringConfig
from ionloom.operators.fragments import build_classifier_rows, flatten
from ionloom.operators.quantify import select_top_fragments
from ionloom.operators.scores import Scores
from ionloom.operators.scoring import apply_scorer
from ionloom.settings import Cutoffs
from ionloom.sources.experiment import LIBRARY_TABLES, Experiment
from ionloom.staging import MAX_BROADCAST_ROWS
from tests.comparison import list_scanned_files
from tests.conftest import configured


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        },
    ):
        yield


@pytest.fixture
def experiment(spark, tiny_data) -> Experiment:
    return Experiment(spark, tiny_data)


@pytest.fixture
def steps(capsys):
    def find_plan_nodes(df, pattern: str) -> list[str]:
        """Return the descriptions of the physical plan nodes whose operator name matches `pattern`."""
        df.explain("formatted")
        return [
            node
            for node in capsys.readouterr().out.split("\n\n")
            if re.match(rf"\s*\(\d+\) ({pattern})", node)
        ]

    return find_plan_nodes


@pytest.fixture
def scored_fragments(spark, experiment):
    scores = Scores.imported(experiment.imported_scores)
    links = stage_identified_links(experiment, scores, Cutoffs())
    with configured(spark, {MAX_BROADCAST_ROWS: 50}):
        return build_narrow_fragments(
            experiment,
            scores,
            links,
            {"fragment_score": experiment.classifier("confident")},
        )


def test_scoring_scans_fragments_once_and_does_not_shuffle_subscores(
    scored_fragments, steps
):
    (scan,) = [
        node
        for node in steps(scored_fragments, "Scan")
        if "feature_transitions" in node
    ]
    assert "total_area_intensity" not in scan
    shuffles = steps(scored_fragments, "Exchange")
    assert shuffles and not any(
        "var_" in node or "SinglePartition" in node for node in shuffles
    )


def test_scoring_avoids_python_udfs_and_forced_library_broadcast(
    scored_fragments, steps
):
    assert not steps(scored_fragments, r"\w*Python|MapIn|BroadcastNested|Cartesian")
    (unknown_ids_join,) = steps(scored_fragments, "BroadcastHashJoin")
    assert "LeftAnti" in unknown_ids_join
    transition_partitioning = r"hashpartitioning\(transition_id#\w+, \d+\)"
    assert not any(
        re.search(transition_partitioning, node)
        for node in steps(scored_fragments, "Exchange")
    )


def test_top_fragments_are_limited_before_shuffle(scored_fragments, steps):
    assert any(
        "Partial" in node
        for node in steps(select_top_fragments(scored_fragments, 3), "WindowGroupLimit")
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 100_000])
def test_measurements_are_shuffled_at_most_twice_and_never_ranked(
    spark, experiment, steps, max_broadcast_rows
):
    scores = Scores.imported(experiment.imported_scores)
    with configured(spark, {MAX_BROADCAST_ROWS: max_broadcast_rows}):
        evidence = FragmentEvidence.gather(
            experiment, scores, ScoringConfig(experiment.classifier("confident"))
        )
        for df in (
            flatten(experiment, scores),
            evidence.scored_table(experiment, scores),
        ):
            # After the partial aggregation for deduplication, measurements appear under aggregation buffer names.
            assert (
                len(
                    [
                        node
                        for node in steps(df, "Exchange")
                        if re.search("var_|(valueSet.*?){10}", node)
                    ]
                )
                == 1
            )
            assert not steps(df, "Window")
    assert not any(name.startswith("var_") for name in evidence.ranked.columns)


def test_column_scorer_scans_fragments_once(experiment, steps):
    scored_df = apply_scorer(build_classifier_rows(experiment), F.col("var_mi_score"))
    assert (
        len(
            [node for node in steps(scored_df, "Scan") if "feature_transitions" in node]
        )
        == 1
    )


def test_flattening_single_run_prunes_other_run_partitions(experiment):
    single_run = experiment.split_by_run(
        "features", "feature_transitions", "imported_scores"
    ).only_runs(["0417"])
    paths = [
        Path(path)
        for path in list_scanned_files(
            flatten(single_run, Scores.imported(single_run.imported_scores))
        )
    ]
    partitions = {path.parent.name for path in paths if path.stem not in LIBRARY_TABLES}
    assert partitions == {"run_id=0417", "run_id=__HIVE_DEFAULT_PARTITION__"}
