"""Jobs that quantify precursors from the fragments that pass FDR control at all four levels.

Fragments are scored by the stored classifier `model_id`; the other three levels use the imported
scores. Each fragment is counted once, even if its peptide maps to multiple proteins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.operators.confidence import (
    CONFIDENT_COLUMNS,
    LABEL_COLUMNS,
    FragmentEvidence,
    filter_confident_rows,
    stage_identified_links,
    build_narrow_fragments,
    get_precursor_labels,
)
from ionloom.operators.fragment_scoring import ScoringConfig
from ionloom.operators.library import build_protein_links
from ionloom.operators.matrix import (
    validate_run_names,
    export_matrix,
    unpivot_matrix,
    build_quantity_rows,
)
from ionloom.operators.quantify import validate_method, select_top_fragments, quantify
from ionloom.operators.scores import Scores
from ionloom.operators.scoring import Scorer
from ionloom.plans.fragments import build_imported_evidence
from ionloom.schemas import CELL, GLOBAL_TABLE, SCORED_FRAGMENT_TABLE
from ionloom.settings import Cutoffs, Estimator, Refit
from ionloom.sources.delimited import (
    read_common_columns,
    read_table,
    get_text_extension,
)
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.sources.run_databases import read_global_model
from ionloom.sources.run_files import find_run_files
from ionloom.staging import collect_run_ids, sized_shuffles, stage


def quant_matrix(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    method: str = "top3",
    model_id: str = "confident",
    scorer: Scorer | str = "stored",
    estimator: Estimator = Estimator(),
    refit: Refit = Refit(),
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Combine all runs into a matrix of precursor intensities with a consensus retention time.

    Fragments are scored as in `score_fragments`. Writes `matrix` as TSV with one column per run, and
    `refits` if the classifier was refitted. Returns the matrix in long format, one row per precursor and run.
    """
    validate_method(method)
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    scoring_config = ScoringConfig(
        experiment.classifier(model_id), scorer, estimator, refit
    )
    run_ids = get_matrix_runs(experiment)
    evidence = FragmentEvidence.gather(
        experiment, Scores.imported(experiment.imported_scores), scoring_config, cutoffs
    )
    if evidence.refits is not None:
        output.write("refits", evidence.refits)
    return _write_matrix(
        output, quantify(evidence.confident(), method), evidence.labels(), run_ids
    )


def quantify_scored_runs(
    spark: SparkSession,
    table_dir: str,
    global_table: str,
    output_dir: str | None = None,
    *,
    method: str = "top3",
    cutoffs: Cutoffs = Cutoffs(),
    compression: str = "none",
) -> DataFrame:
    """Build the same matrix as `quant_matrix` from text files of scored runs and global scores.

    The inputs are written by the `score_fragments` and `global_table` jobs. Runs scored by other tools need a
    `FRAGMENT_QVALUE` column but no score column, and their global scores may be a SQLite database (`*.osw`).
    Runs are read from the `*.tsv` files under `table_dir`, or the `*.tsv.gz` files if `compression` is "gzip".
    """
    validate_method(method)
    extension = get_text_extension("tsv", compression)
    run_ids = sorted(set(find_run_files(spark, table_dir, extension).values()))
    validate_run_names(run_ids)
    scored_fragments = read_common_columns(
        spark, table_dir, SCORED_FRAGMENT_TABLE, extension
    )
    fragments, labels = filter_confident_rows(
        scored_fragments, _read_global_table(spark, global_table), cutoffs
    )
    with sized_shuffles(fragments):
        return _write_matrix(
            OutputStore(spark, output_dir), quantify(fragments, method), labels, run_ids
        )


def quant_matrix_refit(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    method: str = "top3",
    model_id: str = "confident",
    refit: Refit = Refit(),
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Run `quant_matrix` with a classifier refitted on each run instead of the stored weights.

    A fragment's score is its out-of-fold probability of being a target, as in `cv_probability`. Runs that
    cannot be refitted, such as those without decoys, fall back to the stored model; `refits` records which.
    """
    options = {
        "method": method,
        "model_id": model_id,
        "refit": refit,
        "cutoffs": cutoffs,
    }
    return quant_matrix(spark, data, output_dir, scorer="refit", **options)


def confident_fragments(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """List the fragments that pass the protein, peptide, peak-group and fragment cutoffs."""
    evidence = build_imported_evidence(Experiment.of(spark, data), model_id, cutoffs)
    return evidence.confident_with_qvalues().select(*CONFIDENT_COLUMNS)


def top_fragments(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    n: int = 3,
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Return the fragments used to compute each precursor's top-N quantity in each run."""
    validate_method(f"top{n}")
    experiment = Experiment.of(spark, data)
    top_n_fragments = select_top_fragments(
        build_imported_evidence(experiment, model_id, cutoffs).confident_with_qvalues(),
        n,
    )
    annotated = top_n_fragments.join(
        experiment.transitions.select("transition_id", "annotation"), "transition_id"
    )
    fragment_columns = (
        "feature_id",
        "transition_id",
        "annotation",
        "apex_intensity",
        "fragment_qvalue",
    )
    return annotated.select("run_id", "precursor_id", "place", *fragment_columns)


def quantities(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    method: str = "top3",
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Quantify each precursor in each run using the given method: topN, mean, median or sum."""
    validate_method(method)
    return quantify(
        build_imported_evidence(
            Experiment.of(spark, data), model_id, cutoffs
        ).confident(),
        method,
    )


def quant_top_n(
    spark: SparkSession, data: ExperimentSource, *, n: int = 3
) -> DataFrame:
    """Quantify each precursor in each run by the sum of its `n` most confident fragments."""
    return quantities(spark, data, method=f"top{n}")


def quant_sum(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Quantify each precursor in each run by the sum of its confident fragments."""
    return quantities(spark, data, method="sum")


def quant_mean(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Quantify each precursor in each run by the mean of its confident fragments."""
    return quantities(spark, data, method="mean")


def quant_median(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Quantify each precursor in each run by the exact median of its confident fragments."""
    return quantities(spark, data, method="median")


def quant_top_one(spark: SparkSession, data: ExperimentSource) -> DataFrame:
    """Quantify each precursor in each run by its most confident fragment with a non-null intensity."""
    return quantities(spark, data, method="top1")


def complete_precursors(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    method: str = "sum",
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Return every identified precursor observed in each run, with its quantity or nulls if no fragment passed."""
    validate_method(method)
    evidence = build_imported_evidence(Experiment.of(spark, data), model_id, cutoffs)
    observed_precursors = (
        evidence.fragments.filter("is_identified").select(*CELL).distinct()
    )
    precursor_quantities = observed_precursors.join(
        quantify(evidence.confident(), method), CELL, "left"
    ).fillna(0, "n_fragments")
    return precursor_quantities.join(evidence.labels(), "precursor_id").select(
        "run_id", *LABEL_COLUMNS, "intensity", "rt", "n_fragments"
    )


def experiment_catalog(
    spark: SparkSession, data: ExperimentSource, *, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return the identified precursors with their matrix row labels and the number of runs they were observed in."""
    experiment = Experiment.of(spark, data)
    scores = Scores.imported(experiment.imported_scores)
    identified_links = stage_identified_links(experiment, scores, cutoffs).filter(
        "is_identified"
    )
    observed_fragments = build_narrow_fragments(
        experiment, scores, identified_links, {}
    )
    run_counts = observed_fragments.groupBy("precursor_id").agg(
        F.count_distinct("run_id").alias("n_runs")
    )
    return get_precursor_labels(identified_links).join(run_counts, "precursor_id")


def get_matrix_runs(experiment: Experiment) -> list[str]:
    """Return the run IDs used as matrix column names. Raises an error if the names would collide."""
    run_ids = collect_run_ids(experiment.features)
    validate_run_names(run_ids)
    return run_ids


def _read_global_table(spark: SparkSession, path: str) -> DataFrame:
    if not path.endswith(".osw"):
        return read_table(spark, path, GLOBAL_TABLE)
    database = read_global_model(spark, path)
    return build_protein_links(database, Scores.imported(database.imported_scores))


def _write_matrix(
    output: OutputStore,
    precursor_quantities: DataFrame,
    labels: DataFrame,
    run_ids: Sequence[str],
) -> DataFrame:
    matrix_rows = stage(build_quantity_rows(precursor_quantities, labels, run_ids))
    export_matrix(output, "matrix", matrix_rows, run_ids)
    return unpivot_matrix(matrix_rows, run_ids)
