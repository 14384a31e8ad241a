from collections import defaultdict
from datetime import UTC, datetime

import pandas as pd
import pyarrow as pa
import pytest

from ionloom.plans import spectra
from ionloom.schemas import ISOLATION_WINDOWS, MZML_SPECTRA
from ionloom.sources.experiment import Experiment
from ionloom.staging import create_local_df
from tests.comparison import assert_same_rows
from tests.conftest import configured
from tests.spectrum_xml import decode, build_spectrum_xml

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

# Synthetic spectra, most of them deliberately corrupted, paired with the expected error reason.
CASES = [
    (build_spectrum_xml(), None),
    (
        build_spectrum_xml(
            bits=32, compressed=False, target=None, time='value="90" unitName="second"'
        ),
        None,
    ),
    (build_spectrum_xml([], [], compressed=False), None),
    (build_spectrum_xml([], []), None),
    ('<?xml version="1.0"?>\n' + build_spectrum_xml() + "\n<!-- done -->", None),
    (None, "no XML"),
    ("", "malformed XML"),
    (build_spectrum_xml()[:-3], "malformed XML"),
    (build_spectrum_xml()[:200], "malformed XML"),
    (build_spectrum_xml() + "junk", "malformed XML"),
    (build_spectrum_xml() + build_spectrum_xml(), "malformed XML"),
    (build_spectrum_xml().replace("</scan>", "</scna>"), "malformed XML"),
    (build_spectrum_xml(level="two"), "no ms level"),
    (build_spectrum_xml(level="1.5"), "no ms level"),
    (build_spectrum_xml(time='value="1" unitName="hour"'), "no scan start time"),
    (build_spectrum_xml(time='value="NaN" unitName="second"'), "no scan start time"),
    (
        build_spectrum_xml().replace("scan start time", "dwell time"),
        "no scan start time",
    ),
    (build_spectrum_xml().replace("<binary>", "<binary>!"), "bad m/z array"),
    (
        build_spectrum_xml().replace("zlib compression", "no compression"),
        "bad m/z array",
    ),
    (
        build_spectrum_xml(compressed=False).replace(
            "no compression", "zlib compression"
        ),
        "bad m/z array",
    ),
    (build_spectrum_xml().replace("64-bit float", "32-bit float"), "bad m/z array"),
    (build_spectrum_xml().replace("m/z array", "time array"), "bad m/z array"),
    (build_spectrum_xml(intensity=[1.0, 2.0, 3.0]), "bad intensity array"),
]


@pytest.fixture(scope="module")
def delivered(sample_data) -> pd.DataFrame:
    spectra_pdf = pd.read_parquet(f"{sample_data}/mzml_spectra.parquet")
    return spectra_pdf.assign(
        run_id=[path.split("/")[-1].split(".")[0] for path in spectra_pdf.file_path],
        found=spectra_pdf.spectrum_xml.map(decode),
    )


def test_ingested_peaks_match_reference_decoder(
    spark, sample_data, delivered, tmp_path
):
    deduplicated = delivered.drop_duplicates(["file_path", "spectrum_index"])
    expected = [
        {
            "file_path": row.file_path,
            "spectrum_index": row.spectrum_index,
            "peak_index": peak_index,
            "run_id": row.run_id,
        }
        | {name: row.found[name] for name in ("ms_level", "rt", "isolation_mz")}
        | {"mz": mz, "intensity": intensity}
        for row in deduplicated.dropna(subset="found").itertuples()
        for peak_index, (mz, intensity) in enumerate(
            zip(row.found["mz"], row.found["intensity"])
        )
    ]
    assert_same_rows(
        spectra.ingest_spectra(spark, sample_data, str(tmp_path)),
        pa.Table.from_pylist(expected),
        check_types=False,
    )
    assert (
        len(pd.read_parquet(tmp_path / "quarantine.parquet"))
        == deduplicated.found.isna().sum()
        > 0
    )
    assert pd.read_parquet(
        tmp_path / "name_clashes.parquet"
    ).run_id.value_counts().tolist() == [2]


def test_file_report_matches_pandas_counts(spark, sample_data, delivered):
    report = {
        row.file_path: tuple(row)[1:]
        for row in spectra.spectra_file_report(spark, sample_data).collect()
    }
    assert report.keys() == set(delivered.file_path)
    for (path, run_id), rows in delivered.groupby(["file_path", "run_id"]):
        decoded = rows.drop_duplicates("spectrum_index").found
        valid = pd.DataFrame(decoded.dropna().tolist())
        has_name_collision = (
            delivered[delivered.run_id == run_id].file_path.nunique() > 1
        )
        counts = (
            len(rows),
            len(valid),
            decoded.isna().sum(),
            (valid.ms_level == 2).sum(),
            valid.mz.map(len).sum(),
        )
        assert report[path] == (
            run_id,
            has_name_collision,
            *counts,
            valid.rt.min(),
            valid.rt.max(),
        )


def test_conversion_preserves_valid_peaks_when_file_names_collide(
    spark, sample_data, delivered
):
    valid = delivered.drop_duplicates(["file_path", "spectrum_index"]).dropna(
        subset="found"
    )
    peaks_per_file = (
        valid.found.map(lambda spectrum: len(spectrum["mz"]))
        .groupby(valid.file_path)
        .sum()
    )
    peaks_per_run = (
        spectra.convert_spectra(spark, sample_data).groupBy("run_id").count().collect()
    )
    assert sorted(count for _, count in peaks_per_run) == sorted(peaks_per_file)


def build_mzml_document(
    targets: list[float | None],
    seconds: list[float] | None = None,
    damage: dict | None = None,
) -> str:
    """Build synthetic mzML with a survey scan per None target. `damage` maps spectrum index to an (old, new) replacement."""
    scans = []
    for n, target in enumerate(targets):
        time = f'value="{seconds[n] if seconds else 90}" unitName="second"'
        xml = build_spectrum_xml(
            [100.0 + n],
            [1.0],
            index=n,
            level="2" if target else "1",
            target=target,
            time=time,
        )
        scans.append(xml.replace(*(damage or {}).get(n, ("", ""))))
    return f'<mzML><run><spectrumList count="{len(scans)}">{"".join(scans)}</spectrumList></run></mzML>'


def test_converts_mzml_files_to_peaks_with_cycles_and_windows(
    spark, any_task_size, tmp_path
):
    isolation_targets = [None, 410.0, 450.0, None, 410.0, 999.0, None, 450.0]
    documents = {
        **dict.fromkeys(
            ["a+b.raw", "twin.1", "twin.2"], build_mzml_document(isolation_targets)
        ),
        "cut": build_mzml_document([None, 410.0])[:-200],
        "damaged": build_mzml_document(
            [None, 410.0] * 3, damage={2: ("<binary>", "<binary>!")}
        ),
        "lost": build_mzml_document(
            isolation_targets[:5], damage={3: ("</scan>", "</scna>")}
        ),
        "sparse": build_mzml_document(
            [None, 410.0, None, 410.0, 410.0, 410.0, 450.0], [0, 1, 4, 5, 5, 41, 50]
        ),
        "unnumbered": build_mzml_document(
            [None, 410.0, 450.0], damage=dict.fromkeys([1, 2], ("index=", "place="))
        ),
    }
    (upload_dir := tmp_path / "day 1").mkdir()
    for name, text in documents.items():
        (upload_dir / f"{name}.mzML").write_text(text)

    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        assert (
            spectra.stage_mzml_files(spark, str(upload_dir), str(tmp_path)).count()
            == 47
        )
    windows_df = create_local_df(
        spark, [(1, 400.0, 425.0), (2, 425.0, 475.0)], ISOLATION_WINDOWS
    )
    peaks_df = spectra.convert_spectra(
        spark,
        Experiment(spark, str(tmp_path), isolation_windows=windows_df),
        str(tmp_path),
    )
    scans_by_run = defaultdict(list)
    for row in peaks_df.orderBy("mz").collect():
        scans_by_run[row.run_id].append((row.cycle_no, row.window_id))

    expected_scans = [
        (0, None),
        (0, 1),
        (0, 2),
        (1, None),
        (1, 1),
        (1, None),
        (2, None),
        (2, 2),
    ]
    disambiguated_ids = pd.read_parquet(
        tmp_path / "name_clashes.parquet"
    ).distinct_run_id
    assert disambiguated_ids.nunique() == 2 and scans_by_run == {
        **dict.fromkeys(["a+b", *disambiguated_ids], expected_scans),
        **dict.fromkeys(["cut", "unnumbered"], [(0, None)]),
        "damaged": [(0, None), (0, 1), (1, 1), (2, None), (2, 1)],
        "lost": [(0, None), (0, 1), (0, 2), (1, 1)],
        "sparse": [(0, None), (0, 1), (1, None), (1, 1), (1, 1), (10, 1), (12, 2)],
    }
    reasons = sorted(pd.read_parquet(tmp_path / "quarantine.parquet").reason)
    assert reasons == [
        "bad m/z array",
        "malformed XML",
        "malformed XML",
        "no index",
        "no index",
    ]
