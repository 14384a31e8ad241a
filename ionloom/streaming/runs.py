"""Streaming jobs over complete runs. Each inbox file holds all rows of one run for one table.

Fragment q-values depend only on a single complete run, so these jobs keep no streaming state. A run with
missing features or scores is listed in `waiting_runs` and stays pending, across restarts, until they arrive.
A file redelivered under a new name overwrites its run's rows. Each micro-batch reads only its own runs.
The library and the global scores may also grow or change. Affected finished runs are then reprocessed from
the ingested data, so the result always matches that of a batch job on the current data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import aliased_columns
from ionloom.operators.confidence import (
    CONFIDENT_COLUMNS,
    FragmentEvidence,
    get_precursor_labels,
)
from ionloom.operators.fragment_scoring import ScoringConfig
from ionloom.operators.matrix import validate_run_names, with_consensus_rt
from ionloom.operators.quantify import validate_method, quantify
from ionloom.operators.scores import Scores
from ionloom.plans.fragments import SCORE_COLUMNS
from ionloom.plans.incremental import ScoredRuns
from ionloom.plans.matrix_upkeep import QUANTITIES, Matrix, update_matrix
from ionloom.schemas import FEATURE_TRANSITIONS, with_subscores
from ionloom.settings import Cutoffs, Intake
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.sources.restart import StageCache
from ionloom.staging import short_lived_stages, run_concurrently, sized_shuffles
from ionloom.streaming.assembly import RunFileStreams, RunAssembler
from ionloom.streaming.inbox import drain
from ionloom.streaming.surroundings import STATIC_TABLE_SCHEMAS, StaticInputs

# For each streamed table: its unique key within a run, and the name of its row count column.
_DELIVERED = {
    "features": (["feature_id"], "n_features"),
    "feature_transitions": (["feature_id", "transition_id"], "n_fragments"),
    "imported_scores": (["feature_id"], "n_scores"),
}
# Link columns that determine which fragments are ranked and their weights. The global q-values affect neither.
_LINK_STRUCTURE = ("precursor_id", "protein_id", "precursor_decoy")
_DELIVERIES = {
    "run_id": "string",
    **{count_col: "bigint" for _, count_col in _DELIVERED.values()},
}
_RUN_TOTALS = {
    "run_id": "string",
    "n_rows": "bigint",
    "n_confident": "bigint",
    "total_intensity": "double",
}


def score_new_runs(
    spark: SparkSession,
    data: ExperimentSource,
    inbox: str,
    output_dir: str,
    *,
    model_id: str = "confident",
    intake: Intake = Intake(),
) -> DataFrame:
    """Flatten and score each run once as its fragments arrive. Maintains `scored_fragments`, partitioned by run.

    Features and imported scores are read from the experiment, and may be added before or after the fragments.
    """
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    store = ScoredRuns(output, experiment.classifier(model_id))
    static_inputs = StaticInputs(experiment, output, Cutoffs())
    stream = _FragmentStream(
        experiment, output, "score_new_runs", static_inputs, store.scoring.model
    )

    def score_runs(batch_experiment: Experiment, run_ids: list[str]) -> None:
        store.score(static_inputs.links, batch_experiment, run_ids)
        store.ledger.record(run_ids)

    stream.follow(inbox, intake, score_runs)
    return store.read().select(*SCORE_COLUMNS)


def stream_quant_matrix(
    spark: SparkSession,
    data: ExperimentSource,
    inbox: str,
    output_dir: str,
    *,
    method: str = "top3",
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Quantify runs as their fragments arrive, and merge each micro-batch into the tab-separated `matrix`.

    Maintains `quantities`, partitioned by run and stored before the protein and peptide cutoffs are applied, so
    updated global q-values propagate to the matrix without requantifying any run. Returns the matrix quantities
    with each precursor's consensus retention time across all runs so far.
    """
    validate_method(method)
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    scoring = ScoringConfig(experiment.classifier(model_id))
    settings = scoring.model, method, cutoffs.peakgroup, cutoffs.fragment
    static_inputs = StaticInputs(experiment, output, cutoffs, used=_LINK_STRUCTURE)
    stream = _FragmentStream(
        experiment, output, "stream_quant_matrix", static_inputs, *settings
    )

    def quantify_runs(batch_experiment: Experiment, run_ids: list[str]) -> None:
        evidence = FragmentEvidence.gather(
            batch_experiment,
            Scores.imported(batch_experiment.imported_scores),
            scoring,
            cutoffs,
            static_inputs.links,
        )
        passing_df = evidence.within_fragment_fdr().filter(
            F.col("peakgroup_qvalue") < cutoffs.peakgroup
        )
        output.replace(
            "quantities", quantify(passing_df, method).select(*QUANTITIES), run_ids
        )

    def publish_matrix() -> Matrix:
        versions = (
            dict.fromkeys(static_inputs.parts["features"].subfolders())
            | stream.assembly.ledger.versions()
        )
        validate_run_names(list(versions))
        labels_df = get_precursor_labels(static_inputs.links.filter("is_identified"))
        return update_matrix(
            StageCache(output, static_inputs.links_version, cutoffs),
            "quantities",
            versions,
            labels_df,
        )

    stream.follow(inbox, intake, quantify_runs, publish_matrix)
    return with_consensus_rt(publish_matrix().quantities)


def stream_assemble_runs(
    spark: SparkSession,
    data: ExperimentSource,
    features_inbox: str,
    fragments_inbox: str,
    scores_inbox: str,
    output_dir: str,
    *,
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
    intake: Intake = Intake(),
) -> DataFrame:
    """Assemble runs whose features, fragments and peak-group scores arrive separately and in any order.

    `data` holds the library, the global scores and the classifier. A run is flattened, scored and filtered as soon
    as all three of its files have arrived. Maintains `scored_fragments`, `confident_fragments`, `deliveries` and
    `run_totals`, all partitioned by run. Returns one row per run with any ingested data: its status ("done" or
    "waiting"), distinct input row counts, scored row count, and confident fragment count and total intensity.
    """
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    scoring = ScoringConfig(experiment.classifier(model_id))
    static_inputs = StaticInputs(experiment, output, cutoffs, per_run=())
    file_streams = RunFileStreams(
        output, STATIC_TABLE_SCHEMAS | _get_fragment_schemas(experiment)
    )
    assembler = RunAssembler(output, "assembled_runs", scoring.model, cutoffs)

    def load_and_score_runs(run_ids: list[str]) -> None:
        tables = file_streams.tables(run_ids)
        with sized_shuffles(*tables.values()):
            score_runs(static_inputs.around(run_ids, **tables), run_ids)

    def score_runs(batch_experiment: Experiment, run_ids: list[str]) -> None:
        scores = Scores.imported(batch_experiment.imported_scores)
        evidence = FragmentEvidence.gather(
            batch_experiment, scores, scoring, cutoffs, static_inputs.links
        )
        scored_df = evidence.scored_table(batch_experiment, scores, keeps_ranked=True)
        is_confident = evidence.passes_upper_levels & (
            F.col("fragment_qvalue") < cutoffs.fragment
        )
        confident_df = evidence.ranked.filter(is_confident).select(*CONFIDENT_COLUMNS)
        agg_exprs = (
            F.sum("n_proteins"),
            F.count_if(is_confident),
            F.sum(F.when(is_confident, F.col("apex_intensity"))),
        )
        totals_df = evidence.ranked.groupBy("run_id").agg(*agg_exprs).toDF(*_RUN_TOTALS)
        run_concurrently(
            spark,
            lambda: output.replace(
                "scored_fragments", scored_df, run_ids, is_clustered=True
            ),
            lambda: output.replace("confident_fragments", confident_df, run_ids),
            lambda: output.replace("run_totals", totals_df, run_ids, is_clustered=True),
        )

    def process_ready_runs(run_ids: Iterable[str]) -> None:
        static_inputs.refresh()
        assembler.settle(
            run_ids, file_streams.parts, load_and_score_runs, static_inputs.basis
        )

    def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
        if run_ids := file_streams.receive(batch_df):
            tables = file_streams.tables(run_ids)
            with sized_shuffles(*tables.values()):
                output.replace(
                    "deliveries",
                    _count_delivered_rows(tables),
                    run_ids,
                    is_clustered=True,
                )
            process_ready_runs(run_ids)

    process_ready_runs(file_streams.runs())
    inboxes = dict(zip(_DELIVERED, (features_inbox, fragments_inbox, scores_inbox)))
    drain(
        file_streams.stream(inboxes, intake),
        output,
        "stream_assemble_runs",
        ingest_batch,
        intake,
        idle=lambda: process_ready_runs([]),
    )

    finished_df = assembler.ledger.finished().select(
        "run_id", F.lit("done").alias("status")
    )
    totals_df = assembler.ledger.read("run_totals", _RUN_TOTALS)
    counts_df = output.read("deliveries", _DELIVERIES).join(totals_df, "run_id", "left")
    report_df = (
        counts_df.join(finished_df, "run_id", "left")
        .fillna(0)
        .fillna("waiting", "status")
    )
    return report_df.select("run_id", "status", *counts_df.columns[1:])


class _FragmentStream:
    """Streams each run's fragments from an inbox and combines them with its features and scores from the experiment."""

    def __init__(
        self,
        experiment: Experiment,
        output: OutputStore,
        name: str,
        static_inputs: StaticInputs,
        *settings: object,
    ):
        self.output = output
        self.name = name
        self.at_rest = static_inputs
        self.arrivals = RunFileStreams(output, _get_fragment_schemas(experiment))
        self.assembly = RunAssembler(output, f"{name}_ledger", *settings)

    def follow(
        self,
        inbox: str,
        intake: Intake,
        process_runs: Callable[[Experiment, list[str]], None],
        publish: Callable[[], object] = lambda: None,
    ) -> None:
        """Call `process_runs` on each group of complete runs: at startup, after every micro-batch and between polls."""
        file_streams = self.arrivals
        static_inputs = self.at_rest

        def load_and_process_runs(run_ids: list[str]) -> None:
            batch_experiment = static_inputs.around(
                run_ids, **file_streams.tables(run_ids)
            )
            with sized_shuffles(
                batch_experiment.features, batch_experiment.feature_transitions
            ):
                process_runs(batch_experiment, run_ids)

        def process_ready_runs(
            get_updated_run_ids: Callable[[], Iterable[str]] = list,
        ) -> None:
            updated_run_ids, refreshed_run_ids = run_concurrently(
                self.output.spark, get_updated_run_ids, static_inputs.refresh
            )
            self.assembly.settle(
                {*updated_run_ids, *refreshed_run_ids & file_streams.runs()},
                file_streams.parts | static_inputs.parts,
                load_and_process_runs,
                static_inputs.basis,
                [] if static_inputs.has_links else ["global_scores"],
            )
            publish()

        def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
            process_ready_runs(lambda: file_streams.receive(batch_df))

        if file_streams.runs():
            with short_lived_stages(self.output.spark):
                process_ready_runs(file_streams.runs)
        stream_df = file_streams.stream({"feature_transitions": inbox}, intake)
        drain(
            stream_df,
            self.output,
            self.name,
            ingest_batch,
            intake,
            idle=process_ready_runs,
        )
        static_inputs.refresh()


def _get_fragment_schemas(experiment: Experiment) -> dict[str, dict[str, str]]:
    return {
        "feature_transitions": with_subscores(FEATURE_TRANSITIONS, experiment.subscores)
    }


def _count_delivered_rows(tables: dict[str, DataFrame]) -> DataFrame:
    deduplicated_dfs = (
        tables[name]
        .select("run_id", *key_cols)
        .dropna()
        .distinct()
        .select("run_id", F.lit(count_col).alias("figure"))
        for name, (key_cols, count_col) in _DELIVERED.items()
    )
    count_exprs = {
        count_col: F.count_if(F.col("figure") == count_col)
        for _, count_col in _DELIVERED.values()
    }
    return (
        reduce(DataFrame.union, deduplicated_dfs)
        .groupBy("run_id")
        .agg(*aliased_columns(count_exprs))
    )
