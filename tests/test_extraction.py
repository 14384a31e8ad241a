import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ionloom.operators.assays import with_window
from ionloom.operators.matching import TimeBand, match_peaks, merge_skewed_duplicates
from ionloom.plans.library import assign_windows
from ionloom.schemas import ISOLATION_WINDOWS
from ionloom.sources.windows import IsolationWindow, collect_windows, read_window_file
from ionloom.staging import create_local_df

ANCHORS_SCHEMA = {
    "run_id": "string",
    "precursor_id": "bigint",
    "library_rt": "double",
    "observed_rt": "double",
}


def make_anchor_tables(spark, **runs):
    records = [
        (run, i, float(x), float(y))
        for run, points in runs.items()
        for i, (x, y) in enumerate(points)
    ]
    return create_local_df(spark, records, ANCHORS_SCHEMA), create_local_df(
        spark, [(run,) for run in runs], {"run_id": "string"}
    )


def test_with_window_assigns_boundary_to_upper_window_and_null_to_gaps(spark):
    windows = [
        IsolationWindow(1, 400.0, 425.5),
        IsolationWindow(2, 425.5, 430.0),
        IsolationWindow(3, 500.0, 1200.0),
    ]
    expected = {399.99: None, 400.0: 1, 425.5: 2, 430.0: None, 1199.99: 3, 1200.0: None}
    df = create_local_df(spark, [(mz,) for mz in expected], {"mz": "double"})
    assert (
        dict(with_window(df, "mz", windows).select("mz", "window_id").collect())
        == expected
    )
    assert with_window(df, "mz", []).where("window_id IS NULL").count() == len(expected)


def test_reads_window_file_with_whitespace_in_header(spark, tiny_data, tmp_path):
    path = tmp_path / "windows.txt"
    path.write_text("Start  \tEnd \n600.5\t5000\n100\t600.5\n")
    assert read_window_file(spark, str(path)) == [(1, 100.0, 600.5), (2, 600.5, 5000.0)]
    assigned = assign_windows(spark, tiny_data, window_file=str(path)).toPandas()
    assert assigned.window_id.equals(1 + (assigned.precursor_mz >= 600.5))


@pytest.mark.parametrize(
    ("second", "complaint"),
    [((2, 409.0, 420.0), "overlapping"), ((2, 420.0, 420.0), "empty")],
)
def test_rejects_overlapping_or_empty_windows(spark, second, complaint):
    with pytest.raises(ValueError, match=complaint):
        collect_windows(
            create_local_df(spark, [(1, 400.0, 410.0), second], ISOLATION_WINDOWS)
        )


@pytest.mark.parametrize("bands_per_bin", [1, 4])
def test_binned_join_matches_filtered_cross_join(spark, bands_per_bin):
    rng = np.random.default_rng(0)
    probes = pd.DataFrame(
        {
            "probe": range(60),
            "ion": rng.uniform(500, 500.2, 60),
            "at": rng.uniform(-50, 50, 60),
        }
    )
    boundary_mz = np.r_[probes.ion * (1 + 15e-6), probes.ion * (1 - 15e-6), 0.0, -1.0]
    mz = np.r_[rng.uniform(500, 500.2, 2000), boundary_mz]
    rt = np.r_[
        rng.uniform(-60, 60, 2000), probes["at"] + 10, probes["at"] - 10, 0.0, 0.0
    ]
    peaks = pd.DataFrame({"peak": range(len(mz)), "mz": mz, "rt": rt})

    band = TimeBand(F.col("rt"), F.col("at") - 10, F.col("at") + 10, 20.0)
    actual = match_peaks(
        spark.createDataFrame(peaks),
        spark.createDataFrame(probes),
        [],
        "ion",
        15,
        band,
        bands_per_bin,
    )
    pairs = peaks.merge(probes, how="cross")
    expected = pairs[
        ((pairs.mz - pairs.ion).abs() <= pairs.ion * 15e-6)
        & ((pairs.rt - pairs["at"]).abs() <= 10)
    ]
    actual = actual.where("abs(rt - at) <= 10").toPandas()
    assert sorted(zip(actual.peak, actual.probe)) == sorted(
        zip(expected.peak, expected.probe)
    )


def test_merges_duplicate_peaks_only_when_skewed(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "double(greatest(id, 50000)) AS mz", "2D AS intensity"
    )
    merged = merge_skewed_duplicates(skewed_df).toPandas()
    assert (len(merged), merged.intensity.sum()) == (10_000, 120_000)
    uniform_df = skewed_df.where("mz > 50000")
    assert merge_skewed_duplicates(uniform_df) is uniform_df


def brute_force_peak_groups(signal: np.ndarray) -> list[tuple[float, int]]:
    """Return the area and apex cycle of each peak group in a dense trace, sorted by descending area."""
    padded = np.r_[np.zeros(3), signal, 0.0]
    is_rising = np.r_[False, np.diff(np.convolve(padded, np.ones(3), "same")) > 0]
    group_ids = np.cumsum(is_rising & ~np.r_[False, is_rising[:-1]])[3:-1]
    traces = [
        np.where(group_ids == group_id, signal, 0) for group_id in np.unique(group_ids)
    ]
    return sorted(
        ((trace.sum(), trace.argmax()) for trace in traces if trace.any()),
        key=lambda peak: (-peak[0], peak[1]),
    )
