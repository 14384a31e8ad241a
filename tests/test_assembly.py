"""Tests for assembling runs from out-of-order inputs. Files that must not be read are deliberately corrupted."""

from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from ionloom.plans.quantification_sql import CONFIDENT_FRAGMENTS, TOP_THREE_QUANTITIES
from ionloom.settings import Intake
from ionloom.sources import files
from ionloom.sources.output import OutputStore
from ionloom.streaming import runs
from ionloom.streaming.assembly import RunAssembler
from ionloom.streaming.inbox import drain, read_inbox
from tests.comparison import assert_same_rows, run_sql, corrupt_files

INPUT_TABLES = ("features", "feature_transitions", "imported_scores")


@pytest.fixture(scope="module")
def parts(tiny_data) -> dict[str, pa.Table]:
    scores_sql = "SELECT imported_scores.*, run_id FROM imported_scores JOIN features USING (feature_id)"
    return {
        name: run_sql(
            scores_sql if name == "imported_scores" else f"FROM {name}", tiny_data
        )
        for name in INPUT_TABLES
    }


def filter_by_run(table: pa.Table, run_id: str) -> pa.Table:
    return table.filter(pc.field("run_id") == run_id)


def read_waiting_runs(output_dir: Path) -> dict[str, set[str]]:
    return {
        run_id: set(missing_inputs)
        for run_id, missing_inputs in pd.read_parquet(
            output_dir / "waiting_runs.parquet"
        ).values
    }


def test_revised_global_qvalues_update_matrix_without_requantifying(
    spark, tiny_data, parts, tmp_path
):
    inbox = tmp_path / "in"
    scores_path = tmp_path / "imported_scores.parquet"
    output_dir = tmp_path / "out"
    run_id = "pool_deep"

    def run_job():
        return runs.stream_quant_matrix(
            spark, [str(tmp_path), tiny_data], str(inbox), str(output_dir)
        )

    inbox.mkdir()
    pq.write_table(
        filter_by_run(parts["feature_transitions"], run_id), inbox / f"{run_id}.parquet"
    )
    reject_peptides_sql = "SELECT * REPLACE (if(score_level = 'peptide', 1, qvalue) AS qvalue) FROM imported_scores"
    pq.write_table(run_sql(reject_peptides_sql, tiny_data), scores_path)
    assert run_job().isEmpty()

    corrupt_files(output_dir.glob("arrived_*/*/*.parquet"))
    pq.write_table(run_sql("FROM imported_scores", tiny_data), scores_path)
    expected_sql = f"SELECT run_id, precursor_id, intensity FROM ({TOP_THREE_QUANTITIES}) WHERE run_id = '{run_id}'"
    expected = run_sql(expected_sql, tiny_data)
    assert_same_rows(run_job().select(*expected.column_names), expected)
    assert expected.num_rows


def test_assembler_reprocesses_completed_runs_only_when_dependencies_change(
    spark, tmp_path
):
    output = OutputStore(spark, str(tmp_path))
    processed = []
    assembler = RunAssembler(output, "done")
    for run_id, dependency_version in zip(
        "abcd", ["first", "first", "second", "second"]
    ):
        (tmp_path / "t.parquet" / f"run_id={run_id}").mkdir(parents=True)
        (tmp_path / "t.parquet" / f"run_id={run_id}" / "part-0").write_text("rows")
        assembler.settle(
            [run_id], {"t": output.split("t")}, processed.append, dependency_version
        )
    assert processed == [["a"], ["b"], ["a", "b", "c"], ["d"]]


def test_new_run_lists_only_its_own_partition(spark, tmp_path, monkeypatch):
    output = OutputStore(spark, str(tmp_path))
    processed = []
    listed_dirs = []
    assembler = RunAssembler(output, "done")
    original_entries = files._entries
    for run_id in range(100):
        (tmp_path / "t.parquet" / f"run_id={run_id}").mkdir(parents=True)
        (tmp_path / "t.parquet" / f"run_id={run_id}" / "part-0").write_text("rows")
    assembler.settle(map(str, range(99)), {"t": output.split("t")}, processed.append)

    monkeypatch.setattr(
        files,
        "_entries",
        lambda spark, folders: listed_dirs.extend(folders)
        or original_entries(spark, folders),
    )
    assembler.settle(["99"], {"t": output.split("t")}, processed.append)
    assert processed[1:] == [["99"]] and {
        Path(folder).name for folder in listed_dirs
    } == {"run_id=99"}


def test_polling_stream_calls_idle_callback_when_no_files_arrive(spark, tmp_path):
    def on_idle() -> None:
        raise InterruptedError

    (tmp_path / "inbox").mkdir()
    intake = Intake(poll_seconds=1)
    stream = read_inbox(spark, str(tmp_path / "inbox"), {"run_id": "string"}, intake)
    with pytest.raises(InterruptedError):
        drain(
            stream,
            OutputStore(spark, str(tmp_path / "out")),
            "polling",
            lambda *_: None,
            intake,
            idle=on_idle,
        )
    assert not spark.streams.active
