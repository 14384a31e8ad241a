"""Tests that restarts read only new files. Files that must not be read are deliberately corrupted."""

import shutil
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from ionloom.plans.peakgroups_sql import PEPTIDE_QVALUES, peptide_qvalues_sql
from ionloom.sources.experiment import Experiment
from ionloom.sources.manifest import Manifest
from ionloom.sources.output import OutputStore
from tests.comparison import assert_same_rows, get_file_mtimes, run_sql, corrupt_files

LABELS_SCHEMA = {
    "precursor_id": "bigint",
    **dict.fromkeys(["protein_accession", "modified_sequence"], "string"),
    "precursor_charge": "bigint",
}


def write_sample_sheet(path: Path, **amounts: float) -> None:
    schema = pa.schema({"run_id": pa.string(), "relative_amount": pa.float64()})
    pq.write_table(
        pa.table([list(amounts), list(amounts.values())], schema=schema), path
    )


def assert_peptide_scores(out_dir: Path, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert_same_rows(
        pq.read_table(
            out_dir / "peptide_scores.parquet", columns=expected.column_names
        ),
        expected,
    )


def test_reads_only_new_files_and_digests_depend_only_on_row_content(spark, tmp_path):
    def load_manifest() -> Manifest:
        return Manifest(
            Experiment(spark, str(tmp_path)),
            OutputStore(spark, str(tmp_path / "out")),
            "sample_sheet",
        )

    def get_digests() -> dict[str, str]:
        manifest = load_manifest()
        return manifest.per_run(manifest.runs("sample_sheet"), "sample_sheet")

    (table_dir := tmp_path / "sample_sheet.parquet").mkdir()
    write_sample_sheet(table_dir / "first.parquet", a=1.0, b=2.0)
    write_sample_sheet(table_dir / "empty.parquet")
    initial_digests = get_digests()
    initial_mtimes = get_file_mtimes(tmp_path / "out")
    corrupt_files([table_dir / "first.parquet"])
    assert (
        get_digests() == initial_digests
        and get_file_mtimes(tmp_path / "out") == initial_mtimes
    )

    write_sample_sheet(table_dir / "second é+.parquet", b=3.0, c=4.0)
    updated_digests = get_digests()
    assert [
        run
        for run in updated_digests
        if updated_digests[run] != initial_digests.get(run)
    ] == ["b", "c"]
    assert load_manifest().only_runs(["c"]).sample_sheet.collect() == [("c", None, 4.0)]

    shutil.rmtree(table_dir)
    table_dir.mkdir()
    write_sample_sheet(table_dir / "compacted.parquet", c=4.0, a=1.0)
    assert get_digests() == {run: updated_digests[run] for run in "ac"}
