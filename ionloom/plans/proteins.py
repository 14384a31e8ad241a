"""Jobs that quantify protein groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ionloom.operators.matrix import (
    MATRIX_ROW_SCHEMA,
    QUANTITY_HEADERS,
    validate_run_names,
    export_matrix,
    pivot_runs,
    explode_by_run,
)
from ionloom.operators.proteins import compute_protein_quantities
from ionloom.plans.quantification import quant_matrix
from ionloom.settings import Cutoffs
from ionloom.sources.delimited import read_wide_table
from ionloom.sources.experiment import ExperimentSource
from ionloom.sources.output import OutputStore
from ionloom.staging import collect_run_ids, stage

_TITLES = {"protein_group": "ProteinGroup"}


def protein_matrix(
    spark: SparkSession,
    data: ExperimentSource,
    output_dir: str | None = None,
    *,
    method: str = "top3",
    model_id: str = "confident",
    cutoffs: Cutoffs = Cutoffs(),
) -> DataFrame:
    """Quantify protein groups by running `quant_matrix` followed by `roll_up_proteins`."""
    precursor_quantities_df = quant_matrix(
        spark, data, output_dir, method=method, model_id=model_id, cutoffs=cutoffs
    )
    return roll_up_proteins(spark, precursor_quantities_df, output_dir)


def roll_up_proteins(
    spark: SparkSession, matrix: DataFrame | str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate a precursor matrix to protein groups, correcting for sample loading and missing precursors.

    `matrix` is the long-format DataFrame returned by a quantification job, or the path to its TSV
    matrix. Writes `protein_matrix` as TSV, with one column per run. Returns one row per protein group
    and run in which it was observed; missing values are not imputed.
    """
    precursor_quantities_df = (
        _read_matrix_cells(spark, matrix) if isinstance(matrix, str) else matrix
    )
    run_ids = collect_run_ids(precursor_quantities_df)
    validate_run_names(run_ids, _TITLES.values())
    protein_quantities_df = stage(compute_protein_quantities(precursor_quantities_df))
    wide_df = stage(pivot_runs(protein_quantities_df, list(_TITLES), run_ids))
    export_matrix(
        OutputStore(spark, output_dir), "protein_matrix", wide_df, run_ids, _TITLES
    )
    return protein_quantities_df


def _read_matrix_cells(spark: SparkSession, path: str) -> DataFrame:
    wide_df, run_ids = read_wide_table(
        spark,
        path,
        {name: MATRIX_ROW_SCHEMA[name] for name in QUANTITY_HEADERS},
        "intensities",
    )
    return explode_by_run(wide_df, wide_df["intensities"], run_ids)
