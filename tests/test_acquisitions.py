"""Tests for incremental mzML ingestion workflows and overlapping isolation windows."""

from pathlib import Path
from random import Random

import pandas as pd
import pyarrow.parquet as pq
import pytest

from ionloom.operators.assays import with_best_window
from ionloom.plans import acquisitions
from ionloom.plans.extraction_sql import CHROMATOGRAMS, PEAKGROUPS
from ionloom.plans.library import assign_windows
from ionloom.sources.experiment import Experiment
from ionloom.sources.windows import IsolationWindow
from ionloom.staging import create_local_df
from tests.comparison import assert_same_rows, get_file_mtimes, run_sql, corrupt_files
from tests.spectrum_xml import decode


def find_best_window(mz: float, windows: list[IsolationWindow]) -> tuple:
    candidates = [
        (min(mz - start, end - mz), start, -window_id)
        for window_id, start, end in windows
        if start <= mz < end
    ]
    return (
        (-max(candidates)[2], len(candidates), max(candidates)[0])
        if candidates
        else (None, 0, None)
    )


def prepare_sql_inputs(
    spark, output_dir: Path, library_dir: str, sql_input_dir: Path
) -> str:
    """Create a SQL input directory containing the library, its windows and the peaks written by a job."""
    sql_input_dir.mkdir()
    pq.write_table(
        Experiment(spark, str(output_dir)).peaks.toArrow(),
        sql_input_dir / "peaks.parquet",
    )
    for name in ("precursors", "transitions", "isolation_windows"):
        (sql_input_dir / f"{name}.parquet").symlink_to(f"{library_dir}/{name}.parquet")
    return str(sql_input_dir)


@pytest.fixture(scope="module")
def acquired(tiny_data) -> list[list[str]]:
    """Return the valid spectra of each sample acquisition, largest acquisition first."""
    spectra = pd.read_parquet(f"{tiny_data}/mzml_acquisitions.parquet").drop_duplicates(
        ["file_path", "spectrum_index"]
    )
    valid_spectra = spectra[spectra.spectrum_xml.map(decode).notna()].sort_values(
        "spectrum_index"
    )
    return sorted(
        valid_spectra.groupby("file_path").spectrum_xml.agg(list), key=len, reverse=True
    )


def test_folder_sync_handles_added_changed_and_deleted_files(
    spark, tiny_data, acquired, tmp_path
):
    (upload_dir := tmp_path / "up loads").mkdir()
    output_dir = tmp_path / "out"

    def upload(name: str, spectra: list[str]) -> None:
        (upload_dir / f"{name}.mzML").write_text(f"<mzML>{''.join(spectra)}</mzML>")

    def run_sync() -> pd.DataFrame:
        return acquisitions.sync_mzml_folder(
            spark, str(upload_dir), tiny_data, str(output_dir)
        ).toPandas()

    for name, spectra in {
        "stays": acquired[0],
        "_grows+": acquired[1][:300],
        "gone": acquired[0],
    }.items():
        upload(name, spectra)
    upload("twin.1", acquired[0])
    first_result = run_sync()
    assert {"stays", "gone", "twin"} <= set(first_result.run_id)

    unchanged_files = [
        *(output_dir / "peaks.parquet" / "run_id=stays").glob("*.parquet")
    ]
    original_contents = {path: path.read_bytes() for path in unchanged_files}
    corrupt_files([*unchanged_files, upload_dir / "stays.mzML"])
    (upload_dir / "gone.mzML").unlink()
    for name, spectra in {
        "_grows+": acquired[1],
        "new": acquired[2],
        "twin.2": [],
        "junk": ["no spectrum"],
    }.items():
        upload(name, spectra)
    second_result = run_sync()

    assert set(zip(second_result.run_id, second_result.written_in)) == {
        ("stays", 1),
        ("_grows+", 2),
        ("new", 2),
    }
    assert not [
        path
        for run in ("gone", "twin")
        for path in output_dir.glob(f"*.parquet/run_id={run}")
    ]
    changes = pd.read_parquet(output_dir / "file_changes.parquet" / "batch_no=2")
    assert dict(zip(changes.run_id, changes.change)) == {
        **dict.fromkeys(["new", "junk"], "added"),
        "_grows+": "changed",
        **dict.fromkeys(["gone", "twin"], "withdrawn"),
    }
    assert pd.read_parquet(output_dir / "unreadable_files.parquet").run_id.tolist() == [
        "junk"
    ]
    assert pd.read_parquet(output_dir / "name_clashes.parquet").run_id.tolist() == [
        "twin",
        "twin",
    ]

    for path, content in original_contents.items():
        path.write_bytes(content)
    sql_input_dir = prepare_sql_inputs(
        spark, output_dir, tiny_data, tmp_path / "stored"
    )
    n_peaks = sum(len(decode(xml)["mz"]) for spectra in acquired[:3] for xml in spectra)
    assert pq.read_metadata(f"{sql_input_dir}/peaks.parquet").num_rows == n_peaks
    assert_same_rows(
        second_result.drop(columns="written_in"), run_sql(PEAKGROUPS, sql_input_dir)
    )

    corrupt_files(
        [*upload_dir.iterdir(), *output_dir.glob("peaks.parquet/*/*.parquet")]
    )
    mtimes_before = get_file_mtimes(output_dir)
    assert_same_rows(run_sync(), second_result)
    assert get_file_mtimes(output_dir) == mtimes_before
    with pytest.raises(FileNotFoundError):
        acquisitions.sync_mzml_folder(
            spark, str(tmp_path / "mistyped"), tiny_data, str(output_dir)
        )


def test_best_window_handles_overlaps_nesting_gaps_and_ties(spark):
    rng = Random(1)
    starts = [float(rng.randrange(400, 600)) for _ in range(40)]
    windows = [
        IsolationWindow(n, start, start + rng.choice([1, 2, 6, 50]))
        for n, start in enumerate(starts)
    ]
    mz_values = [mz / 2 for mz in range(790, 1320)]
    assigned_df = with_best_window(
        create_local_df(spark, zip([*mz_values, None]), {"mz": "double"}), "mz", windows
    )
    actual = {
        mz: tuple(rest)
        for mz, *rest in assigned_df.select(
            "mz", "window_id", "n_windows", "margin"
        ).collect()
    }
    assert actual == {mz: find_best_window(mz, windows) for mz in mz_values} | {
        None: (None, 0, None)
    }


def test_overlapping_windows_do_not_double_count_peaks(
    spark, tiny_data, acquired, tmp_path
):
    original_windows = Experiment(spark, tiny_data).windows
    min_mz = original_windows[0].mz_start
    max_mz = original_windows[-1].mz_end
    windows = [
        IsolationWindow(n, max(start - 0.5, min_mz), min(end + 0.5, max_mz))
        for n, start, end in original_windows
    ]
    pd.DataFrame(windows).to_csv(
        window_file := tmp_path / "windows.tsv", sep="\t", index=False
    )
    with pytest.raises(ValueError, match="overlapping"):
        assign_windows(spark, tiny_data, window_file=str(window_file))

    chromatograms = acquisitions.overlapping_windows_workflow(
        spark, tiny_data, str(window_file), str(tmp_path / "out")
    ).toPandas()
    sql_input_dir = prepare_sql_inputs(
        spark, tmp_path / "out", tiny_data, tmp_path / "stored"
    )
    n_peaks = sum(len(decode(xml)["mz"]) for spectra in acquired for xml in spectra)
    assert pq.read_metadata(f"{sql_input_dir}/peaks.parquet").num_rows == n_peaks
    # Symmetrically widened windows split at the original boundaries, so results must match the non-overlapping extraction.
    assert_same_rows(
        chromatograms.drop(columns=["window_id", "n_windows", "margin"]),
        run_sql(CHROMATOGRAMS, sql_input_dir),
    )
    assigned = chromatograms.merge(
        pd.read_parquet(f"{tiny_data}/precursors.parquet")
    ).drop_duplicates("precursor_id")
    expected = [find_best_window(mz, windows) for mz in assigned.precursor_mz]
    assert (
        list(zip(assigned.window_id, assigned.n_windows, assigned.margin))
        == expected
        != []
    )
