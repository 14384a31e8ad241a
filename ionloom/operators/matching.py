"""Band join between observed peaks and expected ions (probes).

Spark has no range join, so both sides are binned and equi-joined on the bin number. Every peak falls in
exactly one bin, while each probe is replicated to every bin that its tolerance
overlaps. Bins are logarithmic in m/z, which gives a ppm tolerance a constant width. Binning
also distributes the peaks of a single run or window across all partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.operators.placement import TASK, Partitioning, estimate_num_partitions
from ionloom.staging import stage, estimate_task_count

# Pads the binned range so that floating-point error cannot drop a peak on the boundary.
_BIN_EPSILON = 1e-6
_SAMPLED_SHARE, _SAMPLED_COPIES = 1e-3, 4


@dataclass(frozen=True)
class TimeBand:
    """A second join dimension that matches the peak's `time` to the probe's interval from `start` to `end`.

    It only prunes candidates; the caller must apply the exact time predicate. `span` is a typical interval
    length. If it is a column, it may reference only the join keys.
    """

    time: Column
    start: Column
    end: Column
    span: float | Column


def filter_signal_peaks(peaks: DataFrame, ms_level: int) -> DataFrame:
    """Keep the peaks at `ms_level` with positive intensity. Drop `window_id` for MS1, which has no isolation window."""
    signal_peaks = peaks.filter(
        (F.col("ms_level") == ms_level) & (F.col("intensity") > 0)
    ).drop("ms_level")
    return signal_peaks.drop("window_id") if ms_level == 1 else signal_peaks


def profile_peaks(peaks: DataFrame) -> DataFrame:
    """Compute and stage the `count` of each positive intensity per run, MS level and window.

    In the same pass, a sample of the peaks is also grouped by its coordinates (`place`) for `merge_skewed_duplicates`.
    """
    sampled_coords = F.when(
        F.rand(0) < _SAMPLED_SHARE, F.struct("cycle_no", "rt", "mz")
    )
    with_coords = peaks.filter("intensity > 0").withColumn("place", sampled_coords)
    return stage(
        with_coords.groupBy(
            "run_id", "ms_level", "window_id", "intensity", "place"
        ).count()
    )


def merge_skewed_duplicates(
    peaks: DataFrame, peak_profile: DataFrame | None = None
) -> DataFrame:
    """Sum the intensities of otherwise identical peaks, if any peak has thousands of duplicates.

    Each duplicate would join to every probe in its bin, all in one task. Merging preserves the intensity totals
    but costs a shuffle, so a sample is checked for skew first. The sample comes from `peak_profile`, a
    `profile_peaks` result, or is drawn here if none is given.
    """
    key_cols = [name for name in peaks.columns if name != "intensity"]
    if peak_profile is None:
        sample_counts = peaks.sample(_SAMPLED_SHARE, seed=0).groupBy(*key_cols).count()
    else:
        grouped_sample = peak_profile.filter("place IS NOT NULL").groupBy(
            "run_id", "ms_level", "window_id", "place"
        )
        sample_counts = grouped_sample.agg(F.sum("count").alias("count"))
    if sample_counts.filter(F.col("count") >= _SAMPLED_COPIES).isEmpty():
        return peaks
    return stage(
        peaks.filter("intensity > 0")
        .groupBy(*key_cols)
        .agg(F.sum("intensity").alias("intensity"))
    )


def match_peaks(
    peaks: DataFrame,
    probes: DataFrame,
    on: Sequence[str],
    mz_col: str,
    ppm: float,
    band: TimeBand | None = None,
    bands_per_bin: int = 1,
) -> DataFrame:
    """Join peaks to probes on the keys `on`, where the peak's m/z is within `ppm` of the probe's `mz_col`, inclusive.

    Wider bins replicate each probe less but produce more false candidates, which is worthwhile when there
    are about as many probes as peaks. `peaks` may be a streaming DataFrame.
    """
    expected_mz, tolerance = F.col(mz_col), ppm / 1e6
    log_lower = F.log(expected_mz * (1 - tolerance))
    log_upper = F.log(expected_mz * (1 + tolerance))
    bin_specs = {"_mz_bin": (F.log("mz"), log_lower, log_upper, 2 * tolerance)}
    if band:
        bin_specs["_time_bin"] = (band.time, band.start, band.end, band.span)
    for bin_col, (value, start, end, span) in bin_specs.items():
        peaks, probes = _add_range_join_bins(
            peaks, probes, bin_col, value, start, end, span * bands_per_bin
        )
    return (
        peaks.join(probes, [*bin_specs, *on])
        .filter(F.abs(F.col("mz") - expected_mz) <= expected_mz * tolerance)
        .drop(*bin_specs)
    )


def match_series(
    peaks: DataFrame,
    ions: DataFrame,
    build_probes: Callable[[DataFrame], DataFrame],
    on: Sequence[str],
    mz_col: str,
    ppm: float,
    band: TimeBand,
    bands_per_bin: int = 1,
) -> DataFrame:
    """Run `match_peaks` on the probes that `build_probes` derives from `ions`.

    Probes must share their ion's join keys and times. Ions and peaks are co-partitioned by time bin and `on`, not
    by m/z. The probes and their m/z bins are generated after the shuffle, within each partition.
    """
    n_partitions = max(
        estimate_task_count(peaks),
        estimate_num_partitions(ions.sparkSession, build_probes(ions).count()),
    )
    peaks, ions = _add_range_join_bins(
        peaks,
        ions,
        "_time_bin",
        band.time,
        band.start,
        band.end,
        band.span * bands_per_bin,
    )
    partitioning = Partitioning(["_time_bin", *on], n_partitions)
    probes = build_probes(partitioning.place(ions)).hint("merge")
    join_keys = partitioning.keys(partitioning.by)
    return match_peaks(
        partitioning.place(peaks), probes, join_keys, mz_col, ppm, None, bands_per_bin
    ).drop("_time_bin", TASK)


def _add_range_join_bins(
    peaks: DataFrame,
    probes: DataFrame,
    bin_col: str,
    value: Column,
    start: Column,
    end: Column,
    width: float | Column,
) -> tuple[DataFrame, DataFrame]:
    overlapping_bins = F.sequence(
        F.floor(start / width - _BIN_EPSILON), F.floor(end / width + _BIN_EPSILON)
    )
    return peaks.withColumn(bin_col, F.floor(value / width)), probes.withColumn(
        bin_col, F.explode(overlapping_bins)
    )
