"""Streaming recovery tests: each stream is stopped, restarted, and forced to replay an uncommitted batch."""

from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ionloom.plans.peakgroups_sql import FEATURE_SCORES, PEPTIDE_QVALUES
from ionloom.plans.quantification_sql import TOP_THREE_QUANTITIES
from ionloom.streaming import aggregates, runs, uploads
from ionloom.streaming.inbox import drain
from tests.comparison import assert_same_rows, read_text_table, run_sql
from tests.spectrum_xml import build_spectrum_xml

RUNS = ("0417", "mix_d+spike", "pool_deep")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def write_to_inbox(inbox: Path, table: pa.Table) -> None:
    pq.write_table(table, inbox / f"{len(list(inbox.iterdir()))}.parquet")


def write_run_to_inbox(inbox: Path, folder: str, run_id: str) -> None:
    write_to_inbox(
        inbox,
        pq.read_table(f"{folder}/feature_transitions.parquet").filter(
            pc.field("run_id") == run_id
        ),
    )


def fail_before_next_commit(module, job) -> None:
    """Let `job` write the output of one more batch, and fail before Spark commits that batch."""

    def run_failing_foreach_batch(stream, output, name, handle, intake, **options):
        def process_batch_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise InterruptedError

        drain(stream, output, name, process_batch_then_fail, intake, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(module, "drain", run_failing_foreach_batch)
        job()


def test_matrix_updates_incrementally_as_runs_arrive(spark, tiny_data, inbox, out):
    def run_stream():
        return runs.stream_quant_matrix(spark, tiny_data, str(inbox), str(out))

    def get_populated_columns() -> set[str]:
        cells = read_text_table(out / "matrix.tsv").iloc[:, 5:]
        return set(cells.columns[(cells != "").any()])

    write_run_to_inbox(inbox, tiny_data, RUNS[0])
    fail_before_next_commit(runs, run_stream)
    assert get_populated_columns() == {RUNS[0]}
    for run_id in RUNS[1:]:
        write_run_to_inbox(inbox, tiny_data, run_id)

    expected_sql = f"""
        SELECT run_id, precursor_id, intensity, rt, median(rt) OVER (PARTITION BY precursor_id) AS consensus_rt
        FROM ({TOP_THREE_QUANTITIES}) WHERE run_id IN {RUNS}"""
    assert_same_rows(run_stream(), run_sql(expected_sql, tiny_data))
    assert get_populated_columns() == set(RUNS)


def test_streaming_peptide_qvalues_match_batch_results(spark, sample_data, inbox, out):
    def run_stream():
        return aggregates.stream_peptide_qvalues(
            spark, sample_data, str(inbox), str(out)
        )

    features = pq.read_table(f"{sample_data}/features.parquet")
    write_to_inbox(inbox, features[::2])
    run_stream()
    write_to_inbox(inbox, features[1::2])
    fail_before_next_commit(aggregates, run_stream)
    actual = run_stream().toPandas()

    columns = ["peptide_id", "decoy", "score", "qvalue"]
    assert_same_rows(
        actual[columns], run_sql(PEPTIDE_QVALUES, sample_data).select(columns)
    )
    scored = run_sql(
        f"FROM ({FEATURE_SCORES}) JOIN precursors USING (precursor_id)", sample_data
    ).to_pandas()
    best_features = actual.merge(
        scored,
        left_on=["best_feature_id", "best_run_id"],
        right_on=["feature_id", "run_id"],
    )
    assert best_features.score_y.tolist() == pytest.approx(actual.score.tolist())
    assert actual.n_features.sum() == scored.peptide_id.isin(actual.peptide_id).sum()


def test_duplicate_and_late_spectra_are_stored_exactly_once(spark, inbox, out):
    def run_stream():
        return uploads.stream_ingest_spectra(spark, str(inbox), str(out))

    # Synthetic spectra: one with tied base peaks, one empty, and one truncated.
    xml = [
        build_spectrum_xml([300.0, 100.0, 200.0], [9.0, 1.0, 9.0]),
        build_spectrum_xml([], []),
        build_spectrum_xml()[:50],
    ]

    def upload(*indexes: int) -> None:
        row = {
            "file_path": "in/a.mzML",
            "received_at": datetime(2024, 1, 1, tzinfo=UTC),
        }
        write_to_inbox(
            inbox,
            pa.Table.from_pylist(
                [{**row, "spectrum_index": n, "spectrum_xml": xml[n]} for n in indexes]
            ),
        )

    upload(0, 0)
    run_stream()
    upload(0, 1, 2, 2)
    fail_before_next_commit(uploads, run_stream)
    upload(2, 1, 0)

    assert [
        tuple(row)[3:] for row in run_stream().orderBy("spectrum_index").collect()
    ] == [
        (True, 2, 90.0, 3, 19.0, 200.0),
        (True, 2, 90.0, 0, 0.0, None),
        (False, None, None, None, None, None),
    ]
    assert pd.read_parquet(out / "spectrum_peaks.parquet").mz.tolist() == [
        300.0,
        100.0,
        200.0,
    ]
    assert pd.read_parquet(out / "quarantine.parquet").reason.tolist() == [
        "malformed XML"
    ]
