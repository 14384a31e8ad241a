"""Per-run digests of table contents, used for change detection when a job restarts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL_DIGESTS_SCHEMA = {
    "name": "string",
    "run_id": "string",
    "n_rows": "bigint",
    "xor": "bigint",
    "total": "bigint",
}


class Digests:
    """Content digests that are independent of row order and file layout, computed in one scan without a large shuffle.

    `precomputed_df` holds the output of `compute_partial_digests` for additional rows. Tables of mzML spectra
    are keyed by `file_path` instead of `run_id`.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], precomputed_df: DataFrame | None = None
    ):
        partial_dfs = [compute_partial_digests(name, df) for name, df in tables.items()]
        partial_dfs += (
            []
            if precomputed_df is None
            else [
                precomputed_df.filter("n_rows > 0").selectExpr(*PARTIAL_DIGESTS_SCHEMA)
            ]
        )
        agg_exprs = F.sum("n_rows"), F.bit_xor("xor"), F.sum("total")
        digest_rows = (
            reduce(DataFrame.union, partial_dfs)
            .groupBy("name", "run_id")
            .agg(*agg_exprs)
            .collect()
        )
        self._parts = {(name, run_id): digest for name, run_id, *digest in digest_rows}

    def runs(self, table_name: str) -> list[str]:
        """Return the run IDs in a table, sorted by code point."""
        return sorted(
            run_id
            for name, run_id in self._parts
            if name == table_name and run_id is not None
        )

    def has_rows(self, table_name: str) -> bool:
        return any(name == table_name for name, _ in self._parts)

    def shared(self, *table_names: str) -> str:
        """Return the digest of the rows in the given tables that have no run ID."""
        return repr([self._parts.get((name, None)) for name in table_names])

    def per_run(self, run_ids: Iterable[str], *table_names: str) -> dict[str, str]:
        """Return the digest of each run's rows in the given tables, keyed by run ID."""
        return {
            run_id: repr([self._parts.get((name, run_id)) for name in table_names])
            for run_id in run_ids
        }


def compute_partial_digests(
    table_name: str, df: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute one digest per run and combination of `group_cols` values. These partial aggregates can be merged."""
    content_cols = sorted(set(df.columns) - set(group_cols))
    hash_args = ", ".join(f"`{column}`, isnull(`{column}`)" for column in content_cols)
    run_id_expr = next(
        (column for column in ("run_id", "file_path") if column in content_cols),
        "string(NULL)",
    )
    hashed_df = df.selectExpr(
        f"'{table_name}' AS name",
        f"{run_id_expr} AS run_id",
        f"xxhash64({hash_args}) AS hash",
        *group_cols,
    )
    # Duplicate rows cancel out under XOR, so also sum the hashes, using only their high bits to avoid overflow.
    agg_exprs = (
        "count(*) AS n_rows",
        "bit_xor(hash) AS xor",
        "sum(shiftright(hash, 44)) AS total",
    )
    return hashed_df.groupBy("name", "run_id", *group_cols).agg(*map(F.expr, agg_exprs))
