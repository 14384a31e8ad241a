"""The precursor-by-run matrix.

In Spark, a matrix is a table of sparse rows. Each row stores its values in one map column, `intensities`, keyed by
the 1-based index of the run in code-point order. Rows are densified only on output, and never into separate
columns, so neither stored rows nor query plans grow with the number of runs that a precursor is missing from.
A precursor has at most one input row per run, so no aggregation group is larger than one matrix row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ionloom.functions.columns import array_literal
from ionloom.sources.delimited import TEXT_OPTIONS
from ionloom.sources.output import OutputStore
from ionloom.staging import create_local_df, collect_run_ids

# The columns that precede the run columns, mapped to their headers in the exported matrix.
QUANTITY_HEADERS = {
    "protein": "Protein",
    "peptide": "Peptide",
    "precursor": "Precursor",
    "charge": "Charge",
    "rt": "RT",
}
MATRIX_ROW_SCHEMA = {
    "protein": "string",
    "peptide": "string",
    "precursor": "bigint",
    "charge": "bigint",
    "rt": "double",
    "intensities": "map<bigint, double>",
}


def validate_run_names(
    runs: Sequence[str], headers: Iterable[str] = QUANTITY_HEADERS.values()
) -> None:
    """Raise `ValueError` if a run name collides with a header or another run name, ignoring case."""
    name_counts = Counter(name.lower() for name in (*headers, *runs))
    if collisions := [run for run in runs if name_counts[run.lower()] > 1]:
        raise ValueError(
            f"these run names clash with a matrix column or with each other: {collisions}"
        )


def with_consensus_rt(
    quantities: DataFrame, rt_col: str = "rt", by: Sequence[str] = ()
) -> DataFrame:
    """Add `consensus_rt`: the precursor's median retention time across runs."""
    return quantities.withColumn(
        "consensus_rt", F.median(rt_col).over(Window.partitionBy(*by, "precursor_id"))
    )


def with_column_index(cells: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Add `column_no`, the 1-based index of each cell's run. Evaluating it raises if the run is not in `runs`."""
    if list(runs) != sorted(runs):
        raise ValueError("the runs of a matrix must be in code-point order")
    run_lookup = create_local_df(
        cells.sparkSession,
        enumerate(runs, 1),
        {"column_no": "bigint", "run_id": "string"},
    )
    column_index = F.coalesce(
        "column_no", F.raise_error("a cell belongs to no column of the matrix")
    )
    return cells.join(run_lookup, "run_id", "left").withColumn(
        "column_no", column_index
    )


def build_sparse_rows(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate indexed cells into one row per `keys`, with an `intensities` map in column order. Nulls are omitted."""
    entry = F.when(F.col("intensity").isNotNull(), F.struct("column_no", "intensity"))
    return cells.groupBy(*keys).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("intensities")
    )


def pivot_runs(cells: DataFrame, keys: Sequence[str], runs: Sequence[str]) -> DataFrame:
    """Pivot `cells` into one sparse row of `intensities` per `keys`. `runs` must list every run in `cells`."""
    return build_sparse_rows(with_column_index(cells, runs), keys)


def build_quantity_rows(
    quantities: DataFrame,
    labels: DataFrame,
    runs: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one matrix row per label of each precursor with a non-null intensity, including 0, in any run.

    A separate matrix is built for each group of the `by` columns.
    """
    measured = with_consensus_rt(quantities, by=by).filter(
        F.col("intensity").isNotNull()
    )
    return join_precursor_labels(
        pivot_runs(measured, [*by, "precursor_id", "consensus_rt"], runs), labels, by
    )


def join_precursor_labels(
    precursors: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join labels to pivoted precursors, so a peptide shared by several proteins has the same intensities for each."""
    return precursors.join(labels, "precursor_id").selectExpr(
        *by,
        "protein_accession AS protein",
        "modified_sequence AS peptide",
        "precursor_id AS precursor",
        "precursor_charge AS charge",
        "consensus_rt AS rt",
        "intensities",
    )


def densify_intensities(n_columns: int) -> Column:
    """Convert the sparse `intensities` map to a dense array of length `n_columns`, with nulls for missing values."""
    indices = F.map_keys("intensities")
    null_value = F.lit(None).cast("double")
    ends = F.concat(indices, F.array(F.lit(n_columns + 1)))
    starts = F.concat(F.array(F.lit(0)), indices)
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.array_repeat(null_value, (end - start - 1).cast("int")),
    )
    segments = F.zip_with(
        gaps,
        F.map_values("intensities"),
        lambda gap, value: F.concat(gap, F.array(value)),
    )
    return F.slice(F.flatten(segments), 1, n_columns)


def unpivot_matrix(matrix: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Unpivot the matrix to long format: one row per matrix row and run, including empty cells."""
    return explode_by_run(matrix, densify_intensities(len(runs)), runs)


def explode_by_run(matrix: DataFrame, values: Column, runs: Sequence[str]) -> DataFrame:
    """Explode each matrix row into one row per run, taking `intensity` from the array `values` at that run's index."""
    cells = F.arrays_zip(
        array_literal(runs, "string").alias("run_id"), values.alias("intensity")
    )
    return matrix.select("*", F.inline(cells)).drop("intensities")


def diff_matrix_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two long-format matrices, returning every cell in either with `old_intensity`, new values and `status`."""
    key_cols = ["protein", "peptide", "precursor", "charge", "run_id"]
    old_cells = old.select(*key_cols, F.col("intensity").alias("old_intensity"))
    agg_exprs = (
        F.max(name).alias(name) for name in ("rt", "old_intensity", "intensity")
    )
    cells = (
        new.unionByName(old_cells, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*agg_exprs)
    )
    has_old = F.col("old_intensity").isNotNull()
    has_new = F.col("intensity").isNotNull()
    status = (
        F.when(has_old & has_new, "kept")
        .when(has_new, "gained")
        .when(has_old, "lost")
        .otherwise("empty")
    )
    return cells.select(
        *QUANTITY_HEADERS,
        "run_id",
        "old_intensity",
        "intensity",
        status.alias("status"),
    )


def export_matrix(
    output: OutputStore,
    name: str,
    matrix: DataFrame,
    runs: Sequence[str],
    headers: Mapping[str, str] = QUANTITY_HEADERS,
    by: str | None = None,
) -> None:
    """Write a materialized `matrix` as TSV: the `headers` columns, which are also the sort keys, then one per run."""
    labels = F.to_csv(
        F.struct(*headers), {**TEXT_OPTIONS, "sep": "\t", "header": False}
    )
    values = (
        [F.array_join(densify_intensities(len(runs)).cast("array<string>"), "\t", "")]
        if runs
        else []
    )
    text = F.concat_ws("\t", labels, *values).alias("text")
    partitions = (
        {
            f"{by}={value}": matrix.filter(F.col(by) == value)
            for value in collect_run_ids(matrix, by)
        }
        if by
        else {"": matrix}
    )
    sorted_lines = {
        subfolder: df.orderBy(*headers).select(text)
        for subfolder, df in partitions.items()
    }
    output.export_lines(name, sorted_lines, [*headers.values(), *runs])
