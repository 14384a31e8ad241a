from types import SimpleNamespace

import pandas as pd
import pytest

from ionloom.functions.linear import LinearModel, Scaler
from ionloom.sources.digests import Digests
from ionloom.sources.experiment import Experiment
from ionloom.sources.files import exists
from ionloom.sources.models import save_models
from ionloom.sources.output import OutputStore
from ionloom.sources.restart import LedgerEntry, RunLedger, StageCache
from ionloom.sources.upserts import BatchTable, RunPartitionedBatchTable, UpsertTable
from ionloom.staging import (
    MAX_BROADCAST_ROWS,
    create_local_df,
    stage_lookup_table,
    get_shared_folder,
    short_lived_stages,
    run_concurrently,
    stage,
)
from tests.comparison import get_file_mtimes
from tests.conftest import configured

VALUES_SCHEMA = {"run_id": "string", "value": "int"}


def make_linear_model(name: str, weight: float) -> LinearModel:
    return LinearModel(Scaler({name: 1.0}, {name: 2.0}), {name: weight}, 0.5)


@pytest.fixture
def output(spark, tmp_path) -> OutputStore:
    return OutputStore(spark, str(tmp_path))


def test_staged_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_short_lived_stages_deletes_only_tables_staged_in_scope(spark):
    persistent_df = stage(spark.range(3))
    with short_lived_stages(spark):
        temp_files = stage(persistent_df).inputFiles()
    assert persistent_df.count() == 3 and not any(
        exists(spark, path) for path in temp_files
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(5, True), (6, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, capsys, n_rows, is_broadcast
):
    with configured(
        spark, {MAX_BROADCAST_ROWS: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = spark.range(100).join(stage_lookup_table(spark.range(n_rows)), "id")
        joined_df.explain()
        assert joined_df.count() == n_rows
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_replace_overwrites_or_clears_only_selected_partitions(spark, output, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    output.write(
        "t",
        create_local_df(spark, [("007", 1), ("a=b", 2), ("c", 3)], VALUES_SCHEMA),
        by="run_id",
    )
    original_mtimes = get_file_mtimes(tmp_path / "t.parquet" / "run_id=007")
    output.replace("t", create_local_df(spark, [("c", 4)], VALUES_SCHEMA), ["a=b", "c"])
    assert sorted(output.read("t", VALUES_SCHEMA).collect()) == [("007", 1), ("c", 4)]
    assert (
        get_file_mtimes(tmp_path / "t.parquet" / "run_id=007") == original_mtimes
        and (tmp_path / "notes.txt").exists()
    )


def test_overwrite_backs_up_previous_job_output(spark, output, tmp_path):
    output.write("t", spark.range(1))
    next_job_output = OutputStore(spark, output.folder)
    next_job_output.write("t", spark.range(2))
    assert next_job_output.write("t", spark.range(3)).count() == 3
    assert [
        len(pd.read_parquet(backup)) for backup in (tmp_path / "_replaced").iterdir()
    ] == [1]


def test_write_does_not_overwrite_externally_written_table(spark, output, tmp_path):
    (tmp_path / "features.parquet").write_text("the user's own data")
    with pytest.raises(FileExistsError):
        output.write("features", spark.range(1))
    assert (tmp_path / "features.parquet").read_text() == "the user's own data"


def test_save_models_upserts_by_model_id(spark, output):
    save_models(
        output,
        {
            "one": make_linear_model("rt_length", 1.0),
            "two": make_linear_model("rt_length", 2.0),
        },
    )
    save_models(output, {"one": make_linear_model("var_mi_score", 3.0)})
    stored = Experiment(spark, output.folder).classifiers(["one", "two"])
    assert stored == {
        "one": make_linear_model("var_mi_score", 3.0),
        "two": make_linear_model("rt_length", 2.0),
    }


def test_output_folder_can_overlay_experiment(spark, output, tiny_data):
    save_models(output, {"baseline": make_linear_model("rt_length", 1.0)})
    layered = Experiment(spark, [output.folder, tiny_data])
    assert layered.classifier("baseline") == make_linear_model("rt_length", 1.0)
    assert layered.classifier("confident") == Experiment(spark, tiny_data).classifier(
        "confident"
    )


@pytest.mark.parametrize(
    ("model_id", "complaint"),
    [("unheard of", "no model"), ("peakgroup", "inputs that the data lacks")],
)
def test_missing_or_incompatible_classifier_raises(
    spark, tiny_data, model_id, complaint
):
    with pytest.raises(ValueError, match=complaint):
        Experiment(spark, tiny_data).classifier(model_id)


def test_stage_cache_rebuilds_only_on_settings_change_and_survives_failed_rebuild(
    spark, output
):
    def make_builder(value: int):
        return lambda: create_local_df(spark, [("007", value)], VALUES_SCHEMA)

    def build_failing_df():
        return spark.range(1).selectExpr("int(raise_error('interrupted')) AS value")

    with pytest.raises(Exception, match="interrupted"):
        StageCache(output, "old").table("t", build_failing_df)
    assert StageCache(output, "old").table(
        "t", make_builder(1), by="run_id"
    ).collect() == [("007", 1)]
    with pytest.raises(Exception, match="interrupted"):
        StageCache(output, "new").table("t", build_failing_df)
    assert StageCache(output, "old").table(
        "t", make_builder(2), by="run_id"
    ).collect() == [("007", 1)]
    assert StageCache(output, "new").table(
        "t", make_builder(3), by="run_id"
    ).collect() == [("007", 3)]
    assert StageCache(output, "old").table(
        "t", make_builder(4), by="run_id"
    ).collect() == [("007", 4)]


def test_ledger_uses_only_latest_entry_per_run(output):
    RunLedger(output, "done", "old").record(["a", "b"], LedgerEntry(revision=7))
    RunLedger(output, "done", "new").record(["b"])
    ledger = RunLedger(output, "done", "old")
    assert ledger.runs == {"a": LedgerEntry(revision=7)}
    assert ledger.pending(["a", "b", "c", "d"], runs_per_commit=2) == [
        ["b", "c"],
        ["d"],
    ]


@pytest.mark.parametrize("period", [2, 20])
def test_upsert_keeps_latest_row_and_overwrites_replayed_batch(spark, output, period):
    table = UpsertTable(BatchTable(output, "t", VALUES_SCHEMA), ["run_id"], period)
    assert table.read().isEmpty()
    batches = [
        (0, {"a": 1, "b": 1}),
        (1, {"d": 1}),
        (2, {"b": 2, "c": 2}),
        (2, {"b": None}),
        (3, {"d": 3}),
        (4, {}),
    ]
    for batch_id, changes in batches:
        table.upsert(create_local_df(spark, changes.items(), VALUES_SCHEMA), batch_id)
    assert dict(table.read().collect()) == {"a": 1, "b": None, "d": 3}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 1, "d": 1}


def test_read_prunes_run_partitions_and_batch_replay_is_idempotent(spark, output):
    table = RunPartitionedBatchTable(output, "t", VALUES_SCHEMA)
    for batch_id in (0, 1, 1):
        table.write(
            create_local_df(spark, [("a", 1), ("b", 2), ("", 3)], VALUES_SCHEMA),
            batch_id,
        )
    assert {path.split("/")[-3] for path in table.read(["a"]).inputFiles()} == {
        "run_id=a"
    }
    assert set(table.read(["a", "", "absent"]).collect()) == {
        ("a", 1, 0),
        ("a", 1, 1),
        (None, 3, 0),
        (None, 3, 1),
    }
    assert table.read(before=1).count() == 3


def test_digests_detect_changed_runs_and_ignore_row_order(spark):
    def compute_digests(*rows: tuple) -> dict[str, str]:
        return Digests({"t": create_local_df(spark, rows, VALUES_SCHEMA)}).per_run(
            "abc", "t"
        )

    before = compute_digests(("a", 1), ("a", None), ("b", 1), ("c", 1), ("c", 1))
    after = compute_digests(("a", None), ("b", None), ("a", 1), ("c", 2), ("c", 2))
    assert [run for run in "abc" if before[run] != after[run]] == ["b", "c"]


def test_interrupted_reprocessing_leaves_run_pending_after_input_reverts(spark, output):
    def interrupt(*_):
        raise InterruptedError

    RunLedger(output, "done", inputs={"a": "old"}).record(["a"])
    with pytest.raises(InterruptedError):
        RunLedger(output, "done", inputs={"a": "new"}).catch_up(
            Experiment(spark), [], interrupt
        )
    assert RunLedger(output, "done", inputs={"a": "old"}).pending(["a"]) == [["a"]]


def test_concurrent_steps_inherit_staging_scope_and_propagate_errors(spark):
    with short_lived_stages(spark):
        tables = run_concurrently(
            spark, lambda: stage(spark.range(2)), lambda: stage(spark.range(3))
        )
        assert [df.count() for df in tables] == [2, 3]
        paths = [df.inputFiles()[0] for df in tables]
    assert not any(exists(spark, path) for path in paths)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
