"""Checkpoints that let a restarted job skip completed work.

Stage completion markers and run ledger entries are both written after the data they describe, so
partial output from an interrupted job is never treated as complete. Both include a signature of the
settings and inputs, so work is recomputed when either changes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import batched, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ionloom.schemas import Schema
from ionloom.sources import files
from ionloom.sources.experiment import Experiment
from ionloom.sources.manifest import Manifest
from ionloom.sources.output import OutputStore
from ionloom.sources.split_tables import HIVE_DEFAULT_PARTITION
from ionloom.sources.upserts import BatchTable
from ionloom.staging import create_local_df, short_lived_stages

RUNS_PER_COMMIT = 200
_FINISHED_RUNS_SCHEMA = {"run_id": "string", "attempt": "int", "revision": "int"}
_LEDGER_SCHEMA = {**_FINISHED_RUNS_SCHEMA, "signature": "string", "inputs": "string"}


class LedgerEntry(NamedTuple):
    attempt: int = 1
    revision: int = 1


class StageCache:
    """A cache of workflow tables, each built only if it does not already exist for the same settings.

    The completion marker is stored in the table's folder, so replacing the table also removes its marker.
    """

    def __init__(self, output: OutputStore, *settings: object):
        self.output = output
        self.settings = settings

    def given(self, *settings: object) -> StageCache:
        """Return a cache for downstream stages that also depend on `settings`."""
        return StageCache(self.output, *self.settings, *settings)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        by: str | None = None,
        *,
        is_clustered: bool = False,
        note: object = None,
    ) -> DataFrame:
        """Return the Parquet table `name`, writing it from `build()` on a cache miss. `note` is saved with it as JSON."""
        folder = self.output.path(name)
        if self._is_current(marker := self._record(folder)):
            return self.output.read(name, StructType.fromJson(marker["schema"]))
        df = self.output.write(name, build(), by, is_clustered=is_clustered)
        self._finish(folder, schema=df.schema.jsonValue(), note=note)
        return df

    def report(
        self, name: str, build: Callable[[], DataFrame], message: str
    ) -> DataFrame:
        """Cache a table of issues. If it has rows, warn with their count and `message`, even on a cache hit."""
        return self.output.warn(name, self.table(name, build), message)

    def text(
        self, name: str, export: Callable[[], object], extension: str = "tsv"
    ) -> None:
        """On a cache miss, call `export` to write the text table `name`."""
        self.once(name, export, extension)

    def once(
        self, name: str, write: Callable[[], object], extension: str = "parquet"
    ) -> None:
        """On a cache miss, call `write`, which is responsible for writing all or part of the table `name`."""
        folder = self.output.path(name, extension)
        if not self._is_current(self._record(folder)):
            write()
            self._finish(folder)

    def note(self, name: str) -> object:
        """Return the note saved with the completed Parquet table `name`, regardless of its settings, or None."""
        return self._record(self.output.path(name)).get("note")

    def belong_together(self, *names: str) -> bool:
        """Check that these Parquet tables were all completed with the same settings, not necessarily the current ones."""
        signatures = {
            self._record(self.output.path(name)).get("signature") for name in names
        }
        return len(signatures) == 1 and None not in signatures

    def _is_current(self, marker: dict) -> bool:
        return marker.get("signature") == files.digest(self.settings)

    def _finish(self, folder: str, **metadata: object) -> None:
        marker_json = json.dumps({**metadata, "signature": files.digest(self.settings)})
        files.write_text(self.output.spark, f"{folder}/_FINISHED", marker_json)

    def _record(self, folder: str) -> dict:
        """Read the completion marker. A truncated marker is treated as missing."""
        try:
            return json.loads(
                files.read_text(self.output.spark, f"{folder}/_FINISHED") or "{}"
            )
        except json.JSONDecodeError:
            return {}


class RunLedger:
    """An append-only table of the runs whose per-run outputs are complete.

    Each entry records the job attempt that wrote the run and the run's revision. `inputs` maps the job's runs
    to their input digests; a run recorded with a different digest is treated as incomplete. A run recorded
    without a digest was supplied externally and is accepted as is.
    """

    def __init__(
        self,
        output: OutputStore,
        name: str,
        *settings: object,
        inputs: Mapping[str, str] | None = None,
    ):
        self.output = output
        self.inputs = dict(inputs or {})
        self.signature = files.digest(settings)
        self._table = BatchTable(output, name, _LEDGER_SCHEMA)
        latest = F.max(
            F.struct("batch_no", "attempt", "revision", "signature", "inputs")
        ).alias("latest")
        is_new = not files.exists(output.spark, output.path(name))
        rows = (
            []
            if is_new
            else self._table.read()
            .groupBy("run_id")
            .agg(latest)
            .select("run_id", "latest.*")
            .collect()
        )
        self.entry_no = max((row.batch_no for row in rows), default=0)
        self.runs = {
            row.run_id: LedgerEntry(row.attempt, row.revision)
            for row in rows
            if row.signature == self.signature
            and row.inputs in (None, self.inputs.get(row.run_id, row.inputs))
        }
        self.outdated = {row.run_id for row in rows} - self.runs.keys()
        self.recorded = {row.run_id: row.inputs for row in rows if row.signature}
        self._entry_nos = {row.run_id: row.batch_no for row in rows}

    def pending(
        self, runs: Iterable[str] | None = None, runs_per_commit: int = RUNS_PER_COMMIT
    ) -> list[list[str]]:
        """Group the incomplete `runs` (default: all input runs) into batches that are processed and committed together."""
        pending_runs = (
            run
            for run in (self.inputs if runs is None else runs)
            if run not in self.runs
        )
        return [list(batch) for batch in batched(pending_runs, runs_per_commit)]

    def expect(self, inputs: Mapping[str, str]) -> None:
        """Register new runs, or updated digests of existing runs, while the job is running."""
        for run in self.runs.keys() & inputs.keys():
            if self.recorded[run] not in (None, inputs[run]):
                del self.runs[run]
        self.inputs |= inputs

    def work_off(
        self,
        process: Callable[[list[str]], object],
        entry: LedgerEntry = LedgerEntry(),
        runs_per_commit: int = RUNS_PER_COMMIT,
    ) -> None:
        """Call `process` on each batch of pending runs, then commit that batch to the ledger."""
        for batch in self.pending(runs_per_commit=runs_per_commit):
            # Invalidate old entries first; otherwise they would match again if the input were reverted.
            self._withdraw(self.recorded.keys() & batch)
            with short_lived_stages(self.output.spark):
                process(batch)
            self.record(batch, entry)

    def catch_up(
        self,
        source: Experiment | Manifest,
        tables: Sequence[str],
        process: Callable[[Experiment, list[str]], object],
        entry: LedgerEntry = LedgerEntry(),
        runs_per_commit: int = RUNS_PER_COMMIT,
    ) -> None:
        """Process pending runs like `work_off`, also passing `process` the experiment filtered to each batch.

        With multiple batches, `tables` are first partitioned by run so that each batch scans only its own rows.
        """
        if batches := self.pending(runs_per_commit=runs_per_commit):
            with short_lived_stages(self.output.spark):
                experiment = source.only_runs(
                    [run for batch in batches for run in batch]
                )
                experiment = (
                    experiment.split_by_run(*tables) if len(batches) > 1 else experiment
                )
                self.work_off(
                    lambda batch: process(experiment.only_runs(batch), batch),
                    entry,
                    runs_per_commit,
                )

    def record(self, runs: Sequence[str], entry: LedgerEntry = LedgerEntry()) -> None:
        self._append(
            [(run, *entry, self.signature, self.inputs.get(run)) for run in runs]
        )
        self.runs |= dict.fromkeys(runs, entry)
        self.recorded |= {run: self.inputs.get(run) for run in runs}
        self._entry_nos |= dict.fromkeys(runs, self.entry_no)

    def withdraw_absent(self, *table_names: str) -> None:
        """Invalidate the entries of runs no longer in the input, then drop their partitions from the given tables."""
        self._withdraw(self.recorded.keys() - self.inputs.keys())
        for name in table_names:
            self.output.keep_only(name, {*self.inputs, HIVE_DEFAULT_PARTITION})

    def versions(self) -> dict[str, str]:
        """Return a version hash per input run that changes on every write, for use as a downstream step's `inputs`."""
        return {
            run: files.digest(
                (self.signature, self.recorded[run], self._entry_nos[run])
            )
            for run in self.inputs
        }

    def _withdraw(self, runs: set[str]) -> None:
        if runs:
            self._append([(run, *LedgerEntry(), None, None) for run in runs])
        for run in runs:
            del self.recorded[run]
            self.runs.pop(run, None)

    def _append(self, records: list[tuple]) -> None:
        self._table.write(
            create_local_df(self.output.spark, records, _LEDGER_SCHEMA).coalesce(1),
            self.entry_no + 1,
        )
        self.entry_no += 1

    def read(
        self, name: str, schema: StructType | Schema, runs: Iterable[str] | None = None
    ) -> DataFrame:
        """Read `runs` (default: all current input runs) from an output table partitioned by run."""
        return self.output.read(name, schema, self.inputs if runs is None else runs)

    def stages(self, *settings: object) -> StageCache:
        """Return a cache for stages that depend on all runs, invalidated when a run is added, reprocessed or dropped."""
        return StageCache(
            self.output,
            self._table.name,
            self.entry_no,
            self.signature,
            self.inputs,
            *settings,
        )

    def finished(self) -> DataFrame:
        """Return one row per completed run, with its `attempt` and `revision`."""
        records = [(run, *entry) for run, entry in self.runs.items()]
        return create_local_df(self.output.spark, records, _FINISHED_RUNS_SCHEMA)


def start_attempt(output: OutputStore) -> int:
    """Register a new attempt of the job that writes to `output`, and return the attempt number."""
    folder = output.claim("attempts", "log")
    attempt = next(
        number
        for number in count(1)
        if not files.exists(output.spark, f"{folder}/{number}")
    )
    files.write_text(
        output.spark,
        f"{folder}/{attempt}",
        f"{output.spark.sparkContext.applicationId}\n",
    )
    return attempt
