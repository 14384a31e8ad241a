"""Jobs that align retention times across runs, using the peak groups from `export_peakgroups`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ionloom.operators.alignment import (
    PRECURSOR_KEY,
    best_targets,
    check_tolerance,
    match_across_runs,
    fit_rt_mappings,
    with_aligned_rt,
)
from ionloom.operators.chained_alignment import fit_chained_mappings
from ionloom.operators.matrix import validate_run_names, export_matrix, pivot_runs
from ionloom.plans.peakgroups import stage_imported_peakgroups
from ionloom.schemas import PEAKGROUP_EXPORT
from ionloom.settings import Cutoffs
from ionloom.sources.delimited import read_run_tables
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.sources.output import OutputStore
from ionloom.staging import collect_run_ids, stage

# Headers for the columns that precede the run columns in the aligned matrix.
ALIGNED_TITLES = {"precursor_id": "Precursor", "decoy": "Decoy", "consensus_rt": "RT"}


def align_rt(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Map every run onto the retention time scale of the run with the most identifications. Writes `time_mappings`."""
    mappings = fit_rt_mappings(
        stage_imported_peakgroups(Experiment.of(spark, data), cutoffs)
    )
    return OutputStore(spark, output_dir).write("time_mappings", mappings)


def match_peakgroups(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    cutoffs: Cutoffs = Cutoffs(),
    max_rt_difference: float = 30.0,
) -> DataFrame:
    """Select one peak group per precursor and run so that retention times are consistent across runs.

    Writes `aligned_peakgroups` (also exported as TSV) and `aligned_matrix`, which has one column per run.
    """
    check_tolerance(max_rt_difference)
    experiment = Experiment.of(spark, data)
    output = OutputStore(spark, output_dir)
    runs = collect_run_ids(experiment.features)
    validate_run_names(runs, ALIGNED_TITLES.values())
    passing = stage_imported_peakgroups(experiment, cutoffs)
    matched = output.write(
        "aligned_peakgroups",
        match_across_runs(passing, fit_rt_mappings(passing), max_rt_difference),
    )
    export_aligned_table(output, matched)
    export_aligned_matrix(output, matched, runs)
    return matched


def chained_alignment_workflow(
    spark: SparkSession,
    peakgroups: DataFrame | str,
    output_dir: str | None = None,
    *,
    max_rt_difference: float = 30.0,
    analyte: Sequence[str] = PRECURSOR_KEY,
    min_anchors: int = 2,
) -> DataFrame:
    """Align runs to one time scale, chaining through intermediate runs if a run shares no analytes with the base run.

    `peakgroups` is the DataFrame returned by `export_peakgroups`, or the directory of text files it wrote. `analyte`
    lists the key columns that identify an analyte; they must not be null. Writes `time_mappings`, `unaligned_runs`
    for runs not connected to the base run, and the same tables as `match_peakgroups`. Returns the best target
    peak group per run and analyte, with the run's mapping and `aligned_rt`.

    A longer chain is preferred over a link with fewer than `min_anchors` shared analytes, but such a link is
    still used if the run would otherwise remain unaligned.
    """
    check_tolerance(max_rt_difference)
    output = OutputStore(spark, output_dir)
    is_path = isinstance(peakgroups, str)
    passing = stage(
        read_run_tables(spark, peakgroups, PEAKGROUP_EXPORT) if is_path else peakgroups
    )
    runs = collect_run_ids(passing)
    targets = stage(best_targets(passing, analyte))
    validate_run_names(runs, _get_column_headers(analyte).values())
    mappings = output.write(
        "time_mappings",
        fit_chained_mappings(targets, analyte, runs, min_anchors).coalesce(1),
    )
    output.report(
        "unaligned_runs",
        mappings.filter("depth IS NULL").select("run_id"),
        "runs keep their own times",
    )

    matched = output.write(
        "aligned_peakgroups",
        match_across_runs(passing, mappings, max_rt_difference, analyte),
    )
    export_aligned_table(output, matched, analyte)
    export_aligned_matrix(output, matched, runs, analyte)
    return with_aligned_rt(targets, mappings)


def export_aligned_table(
    output: OutputStore, matched: DataFrame, analyte: Sequence[str] = PRECURSOR_KEY
) -> None:
    output.export("aligned_peakgroups", matched, order=[*analyte, "run_id"])


def export_aligned_matrix(
    output: OutputStore,
    matched: DataFrame,
    runs: Sequence[str],
    analyte: Sequence[str] = PRECURSOR_KEY,
) -> None:
    """Write the analyte-by-run intensity matrix, with each analyte's median aligned retention time."""
    consensus_df = matched.withColumn(
        "consensus_rt", F.median("aligned_rt").over(Window.partitionBy(*analyte))
    )
    headers = _get_column_headers(analyte)
    export_matrix(
        output,
        "aligned_matrix",
        stage(pivot_runs(consensus_df, list(headers), runs)),
        runs,
        headers,
    )


def _get_column_headers(analyte: Sequence[str]) -> dict[str, str]:
    return {
        name: ALIGNED_TITLES.get(name, name.title())
        for name in (*analyte, "decoy", "consensus_rt")
    }
