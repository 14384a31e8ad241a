"""Jobs that flatten scored runs into fragment tables and compute fragment q-values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.operators.binned_fdr import with_approximate_qvalues, with_smoothed_qvalues
from ionloom.operators.confidence import FragmentEvidence
from ionloom.operators.fragment_scoring import ScoringConfig, score_flat_table
from ionloom.operators.fragments import flatten, with_flatten_outcome
from ionloom.operators.scores import Scores
from ionloom.operators.scoring import Scorer
from ionloom.schemas import FRAGMENT_KEY, FRAGMENT_TABLE, TABLE_ORDER
from ionloom.settings import Cutoffs, Estimator, Refit
from ionloom.sources.delimited import read_run_tables, get_text_extension
from ionloom.sources.experiment import MEASUREMENT_TABLES, ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.staging import sized_shuffles, stage

SCORE_COLUMNS = [
    *FRAGMENT_KEY,
    "protein_id",
    "precursor_id",
    "decoy",
    "fragment_score",
    "fragment_qvalue",
]
_ESTIMATE_COLUMNS = [*FRAGMENT_KEY, "protein_id", "decoy", "fragment_score"]


def fragment_table(
    spark: SparkSession, data: ExperimentSource, output_dir: str | None = None
) -> DataFrame:
    """Flatten scored runs into one wide table with a row per fragment and protein.

    Applies no cutoffs and retains decoys. Fails if an ID has conflicting score rows. Writes
    `fragments` as one TSV table per run, sorted by precursor and retention time.
    """
    experiment = Experiment.of(spark, data)
    with sized_shuffles(*map(experiment.table, MEASUREMENT_TABLES)):
        fragments_df = stage(
            build_imported_fragment_table(experiment), {"compression": "zstd"}
        )
        OutputStore(spark, output_dir).export(
            "fragments", fragments_df, by="run_id", order=TABLE_ORDER
        )
    return fragments_df


def dropped_fragment_audit(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Count the fragments that `fragment_table` retains or drops, by run and drop reason."""
    experiment = Experiment.of(spark, data)
    outcomes_df = with_flatten_outcome(
        experiment, Scores.imported(experiment.imported_scores)
    )
    return outcomes_df.groupBy("run_id", "outcome").agg(
        F.count("*").alias("n_fragments")
    )


def score_fragments(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    model_id: str = "confident",
    scorer: Scorer | str = "stored",
    estimator: Estimator = Estimator(),
    refit: Refit = Refit(),
    table_dir: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Score every fragment and compute its q-value within its run.

    `scorer` is "stored" for the classifier `model_id`, "refit", or a custom model (see `ScoringConfig`).
    Fragment tables are read from the text files in `table_dir` if given, otherwise built from the
    experiment. Writes `scored_fragments` as one TSV table per run with all columns, plus `refits`
    after a refit. With `compression="gzip"`, the same output is written as `*.tsv.gz` part files.
    """
    extension = get_text_extension("tsv", compression)
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    fragments_df = (
        read_run_tables(spark, table_dir, FRAGMENT_TABLE).drop("file_name")
        if table_dir
        else None
    )
    scoring_config = ScoringConfig(
        experiment.classifier(model_id, fragments_df), scorer, estimator, refit
    )
    input_dfs = (
        map(experiment.table, MEASUREMENT_TABLES)
        if fragments_df is None
        else [fragments_df := stage(fragments_df)]
    )
    with sized_shuffles(*input_dfs):
        if fragments_df is None:
            scores = Scores.imported(experiment.imported_scores)
            evidence = FragmentEvidence.gather(
                experiment, scores, scoring_config, scores_only=True
            )
            feature_ranges = evidence.feature_ranges(experiment)
            scored_df = evidence.scored_table(
                experiment, scores, keeps_ranked=True, ranges=feature_ranges
            )
            result_df, refits_df, sort_columns = (
                evidence.per_protein(evidence.ranked),
                evidence.refits,
                (),
            )
        else:
            scored_df, refits_df = score_flat_table(fragments_df, scoring_config)
            result_df, sort_columns = scored_df, TABLE_ORDER
        if refits_df is not None:
            output.write("refits", refits_df)
        output.export(
            "scored_fragments",
            scored_df,
            by="run_id",
            order=sort_columns,
            extension=extension,
            is_clustered=True,
        )
    return result_df.select(*SCORE_COLUMNS)


def fragment_qvalues_approx(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_id: str = "confident",
    absolute_error: float = 0.001,
    relative_error: float = 0.05,
) -> DataFrame:
    """Approximate the q-values of `score_fragments` from histograms, within the larger of the two error tolerances."""
    evidence = build_imported_evidence(Experiment.of(spark, data), model_id)
    qvalues_df = with_approximate_qvalues(
        evidence.fragments,
        evidence.by,
        "fragment_score",
        counts=evidence.counts,
        absolute_error=absolute_error,
        relative_error=relative_error,
    )
    return evidence.per_protein(qvalues_df).select(*_ESTIMATE_COLUMNS, "approx_qvalue")


def fragment_qvalues_smoothed(
    spark: SparkSession, data: ExperimentSource, *, model_id: str = "confident"
) -> DataFrame:
    """Estimate fragment q-values per run from fitted target and decoy score distributions instead of counts."""
    evidence = build_imported_evidence(Experiment.of(spark, data), model_id)
    qvalues_df = with_smoothed_qvalues(
        evidence.fragments, evidence.by, "fragment_score", counts=evidence.counts
    )
    return evidence.per_protein(qvalues_df).select(
        *_ESTIMATE_COLUMNS, "smoothed_qvalue"
    )


def build_imported_fragment_table(experiment: Experiment) -> DataFrame:
    """Build the fragment table using the imported scores."""
    return flatten(experiment, Scores.imported(experiment.imported_scores))


def build_imported_evidence(
    experiment: Experiment, model_id: str, cutoffs: Cutoffs = Cutoffs()
) -> FragmentEvidence:
    """Build the experiment's `FragmentEvidence` using a stored classifier and the imported scores."""
    scoring_config = ScoringConfig(experiment.classifier(model_id))
    return FragmentEvidence.gather(
        experiment, Scores.imported(experiment.imported_scores), scoring_config, cutoffs
    )
