"""Jobs that process the spectral library and its experiment-wide peptide and protein scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.operators.assays import with_window
from ionloom.operators.library import (
    build_assay_table,
    get_identified_pairs,
    find_orphan_transitions,
    build_protein_links,
)
from ionloom.operators.scores import Scores
from ionloom.schemas import GLOBAL_TABLE
from ionloom.settings import Cutoffs
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore


def load_library(
    spark: SparkSession, data: ExperimentSource, output_dir: str | None = None
) -> DataFrame:
    """Join the library tables into one assay table with a row per transition.

    Writes `assays`, plus `orphan_transitions` for transitions whose precursor or peptide is missing.
    """
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    output.report(
        "orphan_transitions",
        find_orphan_transitions(experiment),
        "transitions lack a precursor or peptide",
    )
    return output.write("assays", build_assay_table(experiment))


def assign_windows(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    window_file: str | None = None,
    overlaps: str = "reject",
    edge: float = 1.0,
) -> DataFrame:
    """Assign each precursor to the isolation window in which it is fragmented.

    A shared boundary belongs to the upper window. `near_upper_edge` flags precursors less than `edge`
    below the window's upper bound, whose heavier isotopes fall outside it. Windows are read from the
    experiment or from a TSV `window_file`. Overlapping windows raise an error unless `overlaps` is "margin",
    which selects the window whose bounds are furthest from the precursor.
    """
    experiment = Experiment.of(spark, data).with_window_file(window_file, overlaps)
    precursors_df = experiment.precursors.select("precursor_id", "precursor_mz")
    assigned_df = with_window(precursors_df, "precursor_mz", experiment.windows)
    return assigned_df.withColumn(
        "near_upper_edge", F.col("mz_end") - F.col("precursor_mz") < edge
    )


def global_table(
    spark: SparkSession, data: ExperimentSource, output_dir: str | None = None
) -> DataFrame:
    """Flatten the imported experiment-wide scores to one row per protein and precursor.

    Writes `global_table` and also exports it as TSV.
    """
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    protein_links_df = build_protein_links(
        experiment, Scores.imported(experiment.imported_scores)
    )
    global_df = output.write("global_table", protein_links_df.selectExpr(*GLOBAL_TABLE))
    output.export(
        "global_table", global_df, order=["protein_id", "peptide_id", "precursor_id"]
    )
    return global_df


def confident_ids(
    spark: SparkSession, data: ExperimentSource, *, cutoffs: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return the target protein-peptide pairs that pass the experiment-wide q-value cutoffs."""
    experiment = Experiment.of(spark, data)
    return get_identified_pairs(
        build_protein_links(experiment, Scores.imported(experiment.imported_scores)),
        cutoffs,
    )
