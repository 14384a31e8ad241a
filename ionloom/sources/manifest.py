"""Manifest of a job's input files: the runs in each file, with a digest of each run's rows in that file.

The manifest is stored in the job's output folder. On startup the job lists its input files and reads only
those whose path, size and modification time match no manifest entry. A run's digest is aggregated from its
per-file digests, so it depends only on row content: a rewritten or compacted table is scanned again, but
runs with identical rows are not treated as changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.functions.columns import is_in_integers
from ionloom.sources import files
from ionloom.sources.digests import (
    PARTIAL_DIGESTS_SCHEMA,
    Digests,
    compute_partial_digests,
)
from ionloom.sources.experiment import Experiment
from ionloom.sources.output import OutputStore

_MANIFEST_TABLE = "input_files"
_FILE_METADATA_SCHEMA = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}
_MANIFEST_SCHEMA = {
    **PARTIAL_DIGESTS_SCHEMA,
    **_FILE_METADATA_SCHEMA,
    "stamp": "bigint",
}


class Manifest(Digests):
    """Digests of selected experiment tables. Tables passed as DataFrames require a full scan."""

    def __init__(self, experiment: Experiment, output: OutputStore, *names: str):
        self._experiment = experiment
        self._output = output
        self._stored = [name for name in names if experiment.is_stored(name)]
        self._by_run = [
            name for name in self._stored if "run_id" in experiment.table(name).columns
        ]
        if self._stored:
            self._take_in_new_files()
        run_filter = ~F.col("name").isin(self._by_run) | experiment.has_run()
        manifest_df = self._read(self._stored).filter(run_filter)
        super().__init__(
            {
                name: experiment.table(name)
                for name in names
                if name not in self._stored
            },
            manifest_df,
        )

    def only_runs(self, runs: Sequence[str]) -> Experiment:
        """Filter like `Experiment.only_runs`, and also skip files that contain none of `runs`."""
        filtered = self._experiment.only_runs(runs)
        if names := [
            name for name in self._by_run if not set(self.runs(name)) <= set(runs)
        ]:
            matching_df = self._read(names).filter(
                (F.col("n_rows") > 0) & filtered.has_run()
            )
            path_hashes = _group_hashes_by_name(
                matching_df.select("name", F.xxhash64("file_path")).distinct()
            )
            return filtered.only_files(
                {
                    name: is_in_integers(
                        "xxhash64(_metadata.file_path)", path_hashes[name]
                    )
                    for name in names
                }
            )
        return filtered

    def _read(self, names: Sequence[str]) -> DataFrame:
        return self._output.read(_MANIFEST_TABLE, _MANIFEST_SCHEMA, names, by="name")

    def _take_in_new_files(self) -> None:
        listings = {name: self._listing(name) for name in self._stored}
        current_hashes = _group_hashes_by_name(
            reduce(DataFrame.union, listings.values()).select("name", "stamp")
        )
        stored_hashes = _group_hashes_by_name(
            self._read(self._stored).filter("n_rows = 0").select("name", "stamp")
        )
        changed_tables = [
            name for name in self._stored if current_hashes[name] != stored_hashes[name]
        ]
        entry_dfs = []
        for name in changed_tables:
            listing_df, is_new = listings[name], F.lit(True)
            if current_hashes[name] & stored_hashes[name]:
                added = current_hashes[name] - stored_hashes[name]
                removed = stored_hashes[name] - current_hashes[name]
                entry_dfs.append(
                    self._read([name]).filter(~is_in_integers("stamp", removed))
                )
                listing_df = listing_df.filter(is_in_integers("stamp", added))
                is_new = is_in_integers(self._stamp(name), added)
            df = self._experiment.scan(
                name, is_new, self._origin(name).alias("_origin")
            )
            entry_dfs += [
                listing_df,
                compute_partial_digests(name, df, "_origin")
                .select("*", "_origin.*")
                .selectExpr(*_MANIFEST_SCHEMA),
            ]
        if changed_tables:
            self._output.replace(
                _MANIFEST_TABLE,
                reduce(DataFrame.unionByName, entry_dfs),
                changed_tables,
                by="name",
            )

    def _listing(self, name: str) -> DataFrame:
        """Return one placeholder entry (`n_rows` = 0) per file, so the manifest also tracks empty files."""
        files_df = files.list_scan_files(
            self._experiment.spark, [self._experiment.path(name)]
        )
        defaults = {
            column: F.lit(None).cast(data_type)
            for column, data_type in PARTIAL_DIGESTS_SCHEMA.items()
        }
        defaults |= {"name": F.lit(name), "n_rows": F.lit(0).cast("bigint")}
        return (
            files_df.select(self._origin(name).alias("origin"))
            .select("origin.*")
            .withColumns(defaults)
        )

    def _stamp(self, name: str) -> str:
        """Return the SQL expression for a file's fingerprint.

        It includes the column names, because reading a file with different columns invalidates its digests.
        """
        columns_digest = files.digest(self._experiment.table(name).columns)
        return f"xxhash64('{columns_digest}', {', '.join(f'_metadata.{field}' for field in _FILE_METADATA_SCHEMA)})"

    def _origin(self, name: str) -> Column:
        return F.struct(
            *(f"_metadata.{field}" for field in _FILE_METADATA_SCHEMA),
            F.expr(self._stamp(name)).alias("stamp"),
        )


def _group_hashes_by_name(hashes_df: DataFrame) -> dict[str, set[int]]:
    """Collect file hashes by table name. The driver identifies files by hash only."""
    hashes_by_name = defaultdict(set)
    for name, file_hash in hashes_df.collect():
        hashes_by_name[name].add(file_hash)
    return hashes_by_name
