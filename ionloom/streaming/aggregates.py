"""Running aggregates over streams that accept out-of-order and arbitrarily late rows.

Spark's state store holds only state bounded by the library size: one row per peptide. Data that
grows with the number of runs is aggregated per micro-batch and merged into persisted tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.operators.assays import windowed_assays
from ionloom.operators.calibration import calibration_probes, trace_probes
from ionloom.operators.peakgroups import (
    get_best_peptide_scores,
    score_features,
    with_global_qvalues,
)
from ionloom.schemas import PEAKS, build_feature_schema
from ionloom.settings import Extraction, Intake
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.sources.upserts import BatchTable, RunPartitionedBatchTable, UpsertTable
from ionloom.staging import collect_run_ids, stage
from ionloom.streaming.inbox import drain, read_inbox

_BEST_FEATURES = {
    "peptide_id": "bigint",
    "decoy": "int",
    "n_features": "bigint",
    "best_feature_id": "bigint",
    "best_run_id": "string",
    "score": "double",
}
_TRACE_KEY = {
    "run_id": "string",
    "precursor_id": "bigint",
    "transition_id": "bigint",
    "cycle_no": "int",
}
_TRACE_POINTS = {
    **_TRACE_KEY,
    "n_peaks": "bigint",
    "rt": "double",
    "intensity": "double",
}


def stream_peptide_qvalues(
    spark: SparkSession,
    data: ExperimentSource,
    inbox: str,
    output_dir: str,
    *,
    model_id: str = "peakgroup",
    intake: Intake = Intake(),
) -> DataFrame:
    """Track each peptide's best feature and update the global q-values as `features` rows arrive.

    Upserts into `best_features` and overwrites `peptide_scores` after each micro-batch.
    """
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    features_df = read_inbox(
        spark, inbox, build_feature_schema(experiment.peakgroup_subscores), intake
    )
    scored_df = score_features(
        features_df, experiment.precursors, experiment.peakgroup_model(model_id)
    )
    best_feature = F.min(F.struct(-F.col("score"), "feature_id", "run_id"))
    peptides_df = get_best_peptide_scores(
        scored_df,
        experiment,
        F.count("*").alias("n_features"),
        best_feature["feature_id"].alias("best_feature_id"),
        best_feature["run_id"].alias("best_run_id"),
    )
    best_features_table = UpsertTable(
        BatchTable(output, "best_features", _BEST_FEATURES), ["peptide_id"]
    )

    def upsert_batch(updates_df: DataFrame, batch_no: int) -> None:
        best_features_table.upsert(updates_df, batch_no)
        output.write("peptide_scores", with_global_qvalues(best_features_table.read()))

    drain(
        peptides_df,
        output,
        "stream_peptide_qvalues",
        upsert_batch,
        intake,
        mode="update",
    )
    return output.read("peptide_scores", {**_BEST_FEATURES, "qvalue": "double"})


def stream_chromatograms(
    spark: SparkSession,
    data: ExperimentSource,
    inbox: str,
    output_dir: str,
    *,
    extraction: Extraction = Extraction(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Build the calibration precursors' traces as `peaks` rows arrive, to monitor runs during acquisition.

    Each micro-batch appends its partial aggregates to `trace_parts`. The affected runs are then
    re-aggregated into `calibration_traces`, so late peaks update the stored points, replaying a batch
    is idempotent, and the query is stateless.
    """
    output = OutputStore(spark, output_dir)
    probes = calibration_probes(windowed_assays(Experiment.of(spark, data)))
    partials_table = RunPartitionedBatchTable(output, "trace_parts", _TRACE_POINTS)
    agg_exprs = (
        F.sum("n_peaks").alias("n_peaks"),
        F.min("rt").alias("rt"),
        F.sum("intensity").alias("intensity"),
    )

    def merge_batch(peaks_df: DataFrame, batch_no: int) -> None:
        points_df = stage(trace_probes(peaks_df, probes, extraction.anchor_ppm))
        if run_ids := collect_run_ids(points_df):
            partials_table.write(points_df, batch_no)
            output.replace(
                "calibration_traces",
                partials_table.read(run_ids).groupBy(*_TRACE_KEY).agg(*agg_exprs),
                run_ids,
            )

    drain(
        read_inbox(spark, inbox, PEAKS, intake),
        output,
        "stream_chromatograms",
        merge_batch,
        intake,
    )
    return output.read("calibration_traces", _TRACE_POINTS)
