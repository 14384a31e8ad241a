"""Streaming ingestion of uploaded mzML spectra."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import run_name_from_path
from ionloom.schemas import MZML_SPECTRA
from ionloom.settings import Intake
from ionloom.sources import mzml
from ionloom.sources.output import OutputStore
from ionloom.sources.upserts import BatchTable, RunPartitionedBatchTable
from ionloom.staging import collect_run_ids, stage
from ionloom.streaming.inbox import drain, read_inbox

_KEY = {"file_path": "string", "spectrum_index": "bigint"}
_SCAN = {"ms_level": "int", "rt": "double"}
_PEAKS = {
    **_KEY,
    "peak_index": "int",
    "run_id": "string",
    **_SCAN,
    "isolation_mz": "double",
    "mz": "double",
    "intensity": "double",
}
_SPECTRA = {
    **_KEY,
    "received_at": "timestamp",
    "is_good": "boolean",
    **_SCAN,
    "n_peaks": "bigint",
    "total_intensity": "double",
    "base_peak_mz": "double",
    "run_id": "string",
}


def stream_ingest_spectra(
    spark: SparkSession, inbox: str, output_dir: str, *, intake: Intake = Intake()
) -> DataFrame:
    """Decode and deduplicate `mzml_spectra` rows as they are uploaded.

    Appends to `spectrum_peaks`, `quarantine` and the per-spectrum summary table `spectra`, and returns
    the summary. Duplicates can arrive arbitrarily late, so a watermark cannot safely expire keys. Instead,
    each micro-batch is anti-joined against the keys that earlier batches wrote for the same runs.
    """
    output = OutputStore(spark, output_dir)
    peaks_table = RunPartitionedBatchTable(output, "spectrum_peaks", _PEAKS)
    quarantine_table = BatchTable(output, "quarantine", {**_KEY, "reason": "string"})
    spectra_table = RunPartitionedBatchTable(output, "spectra", _SPECTRA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_ids = collect_run_ids(
            batch_df.select(run_name_from_path(F.col("file_path")).alias("run_id"))
        )
        new_df = mzml.distinct_deliveries(batch_df).join(
            spectra_table.read(run_ids, batch_id), mzml.SPECTRUM_KEY, "left_anti"
        )
        spectra_df = stage(mzml.decode_spectra(new_df))
        peaks_table.write(
            mzml.spectrum_peaks(spectra_df.hint("rebalance", "run_id")),
            batch_id,
            is_clustered=True,
        )
        quarantine_table.write(mzml.bad_spectra(spectra_df), batch_id)
        spectra_table.write(_summarize_spectra(spectra_df), batch_id)

    drain(
        read_inbox(spark, inbox, MZML_SPECTRA, intake),
        output,
        "stream_ingest_spectra",
        process_batch,
        intake,
    )
    return spectra_table.read().drop("batch_no", "run_id")


def _summarize_spectra(spectra_df: DataFrame) -> DataFrame:
    return spectra_df.selectExpr(
        "*",
        "problem IS NULL AS is_good",
        "bigint(array_size(mz)) AS n_peaks",
        "aggregate(intensity, 0D, (total, value) -> total + value) AS total_intensity",
        "array_min(zip_with(intensity, mz, (height, at) -> struct(-height AS depth, at AS mz))).mz AS base_peak_mz",
    )
