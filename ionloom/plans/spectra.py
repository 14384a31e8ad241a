"""Jobs that ingest, validate and convert uploaded mzML spectra.

They read the experiment's `mzml_spectra` table, which `stage_mzml_files` builds from a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import aliased_columns
from ionloom.operators.scans import scan_peaks, with_scan_window
from ionloom.sources import mzml
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.staging import stage_lookup_table, stage


def stage_mzml_files(
    spark: SparkSession, mzml_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read a directory of mzML files into one row per spectrum. Writes `mzml_spectra`."""
    return OutputStore(spark, output_dir).write(
        "mzml_spectra", mzml.read_mzml_files(spark, mzml_dir)
    )


def spectra_file_report(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Profile each file before extraction: corrupt and duplicate spectra, retention time range, run name collisions."""
    spectra = mzml.decode_spectra(
        mzml.distinct_deliveries(Experiment.of(spark, data).mzml_spectra)
    )
    metrics = {
        "n_delivered": F.sum("n_delivered"),
        "n_good": F.count_if(F.isnull("problem")),
        "n_bad": F.count("problem"),
        "n_ms2": F.count_if(F.col("ms_level") == 2),
        "n_peaks": F.zeroifnull(F.sum(F.array_size("mz"))),
        "rt_first": F.min("rt"),
        "rt_last": F.max("rt"),
    }
    file_stats = stage(
        spectra.groupBy("file_path", "run_id").agg(*aliased_columns(metrics))
    )
    return mzml.with_name_clash(file_stats).select(
        "file_path", "run_id", "name_clash", *metrics
    )


def ingest_spectra(
    spark: SparkSession, data: ExperimentSource, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate uploaded spectra and decode them into a long-format table of peaks.

    Writes `spectrum_peaks` partitioned by run, `quarantine` with the corrupt spectra and their failure
    reasons, and `name_clashes` with the files that share a run name.
    """
    output = OutputStore(spark, output_dir)
    spectra, _ = _decode_and_report(Experiment.of(spark, data), output)
    peaks = mzml.spectrum_peaks(spectra.hint("rebalance", "run_id"))
    return output.write("spectrum_peaks", peaks, by="run_id", is_clustered=True)


def convert_spectra(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    window_file: str | None = None,
    overlaps: str = "reject",
) -> DataFrame:
    """Convert uploaded spectra into the `peaks` table used for extraction.

    Each fragment scan is assigned the isolation window containing its target m/z. Cycles are counted over all
    scans, including corrupt ones. Files that share a run name are disambiguated with a suffix hashed from their
    paths. Writes `peaks` partitioned by run, `quarantine`, and `name_clashes` with the assigned run names.
    """
    experiment = Experiment.of(spark, data).with_window_file(window_file, overlaps)
    output = OutputStore(spark, output_dir)
    windows = experiment.windows
    spectra, name_clashes = _decode_and_report(experiment, output)
    spectra_with_run_ids = spectra.join(
        stage_lookup_table(name_clashes.drop("run_id")), "file_path", "left"
    )
    scans = with_scan_window(
        spectra_with_run_ids.withColumn(
            "run_id", F.coalesce("distinct_run_id", "run_id")
        ),
        windows,
    )
    return output.write("peaks", scan_peaks(scans), by="run_id", is_clustered=True)


def _decode_and_report(
    experiment: Experiment, output: OutputStore
) -> tuple[DataFrame, DataFrame]:
    spectra = stage(
        mzml.decode_spectra(mzml.distinct_deliveries(experiment.mzml_spectra))
    )
    output.report(
        "quarantine", mzml.bad_spectra(spectra), "damaged spectra were set aside"
    )
    run_files = mzml.with_name_clash(spectra.select("run_id", "file_path").distinct())
    suffix = F.substring(F.sha2("file_path", 256), 1, mzml.SUFFIX_DIGITS)
    distinct_run_id = F.concat_ws("-", "run_id", suffix).alias("distinct_run_id")
    name_clashes = run_files.filter("name_clash").select(
        "run_id", "file_path", distinct_run_id
    )
    return spectra, output.report(
        "name_clashes", name_clashes, "files share a run name with another"
    )
