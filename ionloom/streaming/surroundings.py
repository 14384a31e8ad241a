"""Static tables that streamed runs are joined with: the library, the global scores, and per-run inputs."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.operators.confidence import stage_identified_links
from ionloom.operators.scores import Scores
from ionloom.schemas import FEATURE_KEY, FEATURES, IMPORTED_SCORES
from ionloom.settings import Cutoffs
from ionloom.sources import files
from ionloom.sources.digests import Digests
from ionloom.sources.experiment import LIBRARY_TABLES, Experiment
from ionloom.sources.manifest import Manifest
from ionloom.sources.output import OutputStore
from ionloom.sources.restart import RunLedger
from ionloom.sources.split_tables import HIVE_DEFAULT_PARTITION, PartitionedTable
from ionloom.staging import (
    StageFolder,
    create_local_df,
    run_concurrently,
    sized_shuffles,
)

STATIC_TABLE_SCHEMAS = {"features": FEATURES, "imported_scores": IMPORTED_SCORES}


class StaticInputs:
    """Keeps `links` and the per-run feature and peak-group score tables in `parts` up to date.

    A table already partitioned by run is read in place, and the files in its run partitions are never listed here.
    Any other table is copied to the output folder, partitioned by run, so that a new file overwrites only the
    partitions of its own runs. Such a table may also be missing initially.

    `basis` is a digest of the inputs shared by all runs: the transitions and the `used` columns of the links.
    It is content-based, so rewriting files or adding only peak-group scores does not change it.
    """

    def __init__(
        self,
        experiment: Experiment,
        output: OutputStore,
        cutoffs: Cutoffs,
        per_run: Sequence[str] = (*STATIC_TABLE_SCHEMAS,),
        used: Sequence[str] = ("*",),
    ):
        self._experiment = experiment
        self._output = output
        self._cutoffs = cutoffs
        self._per_run = per_run
        self._folder = StageFolder(experiment.spark)
        self._states = {}
        self._used = used
        self.parts: dict[str, PartitionedTable] = {}
        self.links: DataFrame | None = None
        self.links_version = None
        self.has_links = False
        self.basis = ""

    def refresh(self) -> set[str]:
        """Load changed files and return the IDs of the runs whose copied partitions were overwritten."""
        self._experiment = self._experiment.reopened()
        fingerprints = {
            name: self._state(name)
            for name in (*self._per_run, "imported_scores", *LIBRARY_TABLES)
        }
        if fingerprints == self._states:
            return set()
        partitioned_tables = {name: self._stored_by_run(name) for name in self._per_run}
        self.parts = {
            name: table or self._output.split(f"copied_{name}")
            for name, table in partitioned_tables.items()
        }
        unpartitioned_names = [
            name
            for name, table in partitioned_tables.items()
            if fingerprints[name] and not table
        ]
        manifest = (
            Manifest(self._experiment, self._output, *unpartitioned_names)
            if unpartitioned_names
            else None
        )
        copy_steps = [
            partial(self._copy_changed_runs, manifest, name)
            for name in unpartitioned_names
        ]
        refresh_links = partial(
            self._relink,
            files.digest(
                [fingerprints[name] for name in ("imported_scores", *LIBRARY_TABLES)]
            ),
        )
        with (
            sized_shuffles(*map(self._experiment.table, unpartitioned_names))
            if unpartitioned_names
            else nullcontext()
        ):
            _, *copied_run_ids = run_concurrently(
                self._output.spark, refresh_links, *copy_steps
            )
        self._states = fingerprints
        return set().union(*copied_run_ids)

    def around(
        self, run_ids: Sequence[str], **streamed_tables: DataFrame
    ) -> Experiment:
        """Return an experiment with the library and only these runs' rows. The global scores are in `links` instead."""
        static_tables = {
            name: table.read(STATIC_TABLE_SCHEMAS[name], run_ids)
            for name, table in self.parts.items()
        }
        return self._experiment.with_tables(**static_tables, **streamed_tables)

    def _state(self, name: str) -> str | None:
        """Return a fingerprint of the table's files outside its run partitions, or None if the table does not exist."""
        if not (self._experiment.has(name) and self._experiment.is_stored(name)):
            return "given" if self._experiment.has(name) else None
        file_states = files.list_file_states_recursive(
            self._output.spark, [self._experiment.path(name)], _is_run_partition_entry
        )
        return files.digest(
            [bool(self._stored_by_run(name)), *sorted(file_states.items())]
        )

    def _stored_by_run(self, name: str) -> PartitionedTable | None:
        if self._experiment.has(name) and self._experiment.is_stored(name):
            table = PartitionedTable(self._output.spark, self._experiment.path(name))
            return table if table.subfolders() else None
        return None

    def _relink(self, version: str) -> None:
        if version == self.links_version:
            return
        if table := self._stored_by_run("imported_scores"):
            experiment = self._experiment.with_tables(
                imported_scores=table.read(IMPORTED_SCORES, [HIVE_DEFAULT_PARTITION])
            )
        elif self._experiment.has("imported_scores"):
            experiment = self._experiment
        else:
            experiment = self._experiment.with_tables(
                imported_scores=create_local_df(self._output.spark, [], IMPORTED_SCORES)
            )
        self._folder.remove()
        with self._folder.receiving():
            self.links = stage_identified_links(
                experiment, Scores.imported(experiment.imported_scores), self._cutoffs
            )
        transitions_df = experiment.transitions.select("transition_id", "annotation")
        content_digests = Digests(
            {"links": self.links.select(*self._used), "transitions": transitions_df}
        )
        self.basis = files.digest(content_digests.shared("links", "transitions"))
        self.links_version, self.has_links = version, content_digests.has_rows("links")

    def _copy_changed_runs(self, manifest: Manifest, name: str) -> set[str]:
        resolved_scores_df = self._scores_without_run(name)
        sources = (
            [manifest]
            if resolved_scores_df is None
            else [manifest, Digests({name: resolved_scores_df})]
        )
        run_ids = sorted({run_id for source in sources for run_id in source.runs(name)})
        source_digests = [source.per_run(source.runs(name), name) for source in sources]
        input_versions = {
            run_id: "".join(by_run.get(run_id, "") for by_run in source_digests)
            for run_id in run_ids
        }

        def copy_runs(batch_run_ids: list[str]) -> None:
            df = manifest.only_runs(batch_run_ids).table(name)
            df = (
                df if resolved_scores_df is None else df.unionByName(resolved_scores_df)
            )
            self._output.replace(
                f"copied_{name}",
                df.filter(F.col("run_id").isin(batch_run_ids)),
                batch_run_ids,
            )

        ledger = RunLedger(self._output, f"copied_{name}_runs", inputs=input_versions)
        changed_run_ids = {
            run_id for batch_run_ids in ledger.pending() for run_id in batch_run_ids
        }
        ledger.work_off(copy_runs, runs_per_commit=max(len(run_ids), 1))
        return changed_run_ids

    def _scores_without_run(self, name: str) -> DataFrame | None:
        """Return the peak-group scores with a null `run_id`, filled in by a join against all feature keys."""
        if name != "imported_scores" or not self._experiment.has("features"):
            return None
        missing_run_df = self._experiment.imported_scores.filter(
            "feature_id IS NOT NULL AND run_id IS NULL"
        ).drop("run_id")
        return (
            None
            if missing_run_df.isEmpty()
            else missing_run_df.join(
                self._experiment.features.select(*FEATURE_KEY), "feature_id"
            )
        )


def _is_run_partition_entry(name: str) -> bool:
    return (
        name.startswith(("run_id=", "_")) and name != f"run_id={HIVE_DEFAULT_PARTITION}"
    )
