"""Workflows that incrementally process a growing set of mzML acquisitions.

Both write the tables of `ionloom.plans.conversion`, `calibration` and `chromatograms` partitioned by run, and
`rejected_runs` for poor calibrations. Files with duplicate run names are reported and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ionloom.operators.assays import with_best_window
from ionloom.plans.conversion import Conversion
from ionloom.plans.extraction import PEAKGROUPS
from ionloom.plans.spectra_workflows import extract_runs, store_peakgroups
from ionloom.settings import Extraction
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.sources.restart import StageCache
from ionloom.sources.uploads import Uploads

_TRACE_POINT = {
    "run_id": "string",
    "precursor_id": "bigint",
    "transition_id": "bigint",
    "cycle_no": "int",
}
_SIGNAL = dict.fromkeys(["rt", "intensity", "observed_mz"], "double")


def sync_mzml_folder(
    spark: SparkSession,
    mzml_dir: str,
    data: ExperimentSource,
    output_dir: str,
    *,
    window_file: str | None = None,
    overlaps: str = "reject",
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Incrementally sync the stored peaks, chromatograms and `peakgroups` with a directory of mzML files.

    `data` provides the library. Each invocation decodes and extracts only new or modified files, and removes
    the runs of deleted files from every table. If the directory is unchanged, no spectra or peaks are read and
    nothing is written. Returns the stored peak groups, with the attempt number that wrote each in `written_in`.
    """
    experiment = Experiment.of(spark, data).with_window_file(window_file, overlaps)
    output = OutputStore(spark, output_dir)
    conversion = Conversion(
        Uploads.in_folder(spark, mzml_dir), experiment.windows, output
    ).catch_up()
    ledger = extract_runs(
        experiment, output, extraction, ["peakgroups"], store_peakgroups, conversion
    )
    peakgroups = ledger.read("peakgroups", PEAKGROUPS).drop(
        "expected_rt", "peak_quality", "feature_id"
    )
    return peakgroups.join(
        ledger.finished().selectExpr("run_id", "attempt AS written_in"), "run_id"
    )


def overlapping_windows_workflow(
    spark: SparkSession,
    data: ExperimentSource,
    window_file: str,
    output_dir: str | None = None,
    *,
    mzml_dir: str | None = None,
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Extract chromatograms from mzML acquisitions whose isolation windows may overlap, nest or leave gaps.

    Each precursor and fragment scan is assigned to the single window whose edges are furthest from its m/z, so
    no peak is counted twice for a transition. Spectra are read from `mzml_dir` if given, otherwise from the
    experiment's `mzml_acquisitions`. Also writes `precursor_windows` and `precursors_without_window`. Returns the
    chromatograms with each precursor's window, the number of windows that contain it, and its `margin`.
    """
    experiment = Experiment.of(spark, data).with_window_file(window_file, "margin")
    output = OutputStore(spark, output_dir)
    conversion = Conversion(
        Uploads.of(experiment, output, mzml_dir), experiment.windows, output
    ).catch_up()
    ledger = extract_runs(experiment, output, extraction, conversion=conversion)

    cache = StageCache(output, ledger.signature)
    precursors = experiment.precursors.select("precursor_id", "precursor_mz")
    assignments = cache.table(
        "precursor_windows",
        lambda: with_best_window(precursors, "precursor_mz", experiment.windows),
    )
    unassigned = assignments.filter("n_windows = 0").select(*precursors.columns)
    cache.report(
        "precursors_without_window",
        lambda: unassigned,
        "precursors lie in no isolation window",
    )
    chromatograms = ledger.read("chromatograms", _TRACE_POINT | _SIGNAL).join(
        assignments, "precursor_id"
    )
    return chromatograms.select(
        *_TRACE_POINT, "window_id", "n_windows", "margin", *_SIGNAL
    )
