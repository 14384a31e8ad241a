"""Assemble runs from input tables that arrive separately and in any order.

Each input table is partitioned by run, so the partitions themselves are the durable record of what has arrived.
A run is processed once all its inputs are present, and reprocessed whenever one of them is replaced. Unless an
input shared by all runs changes, only the partitions of new or waiting runs are listed or read.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ionloom.functions.columns import run_name_from_path
from ionloom.schemas import Schema
from ionloom.settings import Intake
from ionloom.sources.output import OutputStore
from ionloom.sources.restart import RunLedger, StageCache
from ionloom.sources.run_files import decode_percent_escapes
from ionloom.sources.split_tables import PartitionedTable
from ionloom.staging import create_local_df
from ionloom.streaming.inbox import read_inbox

log = logging.getLogger(__name__)

WAITING_RUNS_SCHEMA = {"run_id": "string", "lacks": "array<string>"}


class RunFileStreams:
    """Ingests files that each hold one complete run of a table into `arrived_<table>`, partitioned by run."""

    def __init__(self, output: OutputStore, schemas: Mapping[str, Schema]):
        self.output, self.layouts = output, schemas
        self.parts = {name: output.split(f"arrived_{name}") for name in schemas}

    def stream(self, inboxes: Mapping[str, str], intake: Intake) -> DataFrame:
        """Union all inboxes into one stream. A missing `run_id` is derived from the source file name."""
        streams = (
            _read_tagged_inbox(
                self.output.spark, name, inboxes[name], self.layouts[name], intake
            )
            for name in inboxes
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            streams,
        )

    def receive(self, batch_df: DataFrame) -> list[str]:
        """Overwrite the table and run partition of each file in a micro-batch, and return the affected run IDs.

        If several files cover the same table and run, only the latest is kept, as if they came in separate batches.
        """
        # min/max on a struct uses sort-based aggregation, so deduplicate to one row per file first.
        files_df = batch_df.select("part", "run_id", "delivery").distinct()
        file_range_df = files_df.groupBy("part", "run_id").agg(
            F.max("delivery").alias("last"), F.min("delivery").alias("first")
        )
        latest_files = file_range_df.selectExpr(
            "part", "run_id", "last.file_path", "first != last AS supersedes"
        ).collect()
        if duplicate_run_ids := sorted(
            {row.run_id for row in latest_files if row.supersedes}
        ):
            log.warning(
                "several files arrived for the runs %s; the last one counts",
                duplicate_run_ids,
            )
            join_key_schema = dict.fromkeys(["part", "run_id", "file_path"], "string")
            with_path_df = batch_df.withColumn("file_path", F.col("delivery.file_path"))
            batch_df = with_path_df.join(
                create_local_df(self.output.spark, latest_files, join_key_schema),
                list(join_key_schema),
                "semi",
            )
        for name, schema in self.layouts.items():
            if run_ids := [row.run_id for row in latest_files if row.part == name]:
                table_df = batch_df.filter(F.col("part") == name).selectExpr(*schema)
                self.output.replace(
                    f"arrived_{name}", table_df, run_ids, is_clustered=True
                )
        return sorted({row.run_id for row in latest_files})

    def tables(self, run_ids: Sequence[str]) -> dict[str, DataFrame]:
        return {
            name: table.read(self.layouts[name], run_ids)
            for name, table in self.parts.items()
        }

    def runs(self) -> set[str]:
        """Return the IDs of runs with data in at least one ingested table."""
        return {
            run_id for table in self.parts.values() for run_id in table.subfolders()
        }


class RunAssembler:
    """Tracks processed runs in the ledger `name`, and incomplete runs with their missing inputs in `waiting_runs`."""

    def __init__(self, output: OutputStore, name: str, *settings: object):
        self.ledger = RunLedger(output, name, *settings)
        self.waiting: dict[str, list[str]] = {}
        self._basis = ""

    def settle(
        self,
        run_ids: Iterable[str],
        input_tables: Mapping[str, PartitionedTable],
        process_runs: Callable[[list[str]], object],
        shared_digest: str = "",
        missing_shared_inputs: Sequence[str] = (),
    ) -> None:
        """Process the given and waiting runs whose inputs are complete and not yet processed at their current version.

        `shared_digest` identifies the inputs shared by all runs. When it changes, finished runs are reprocessed too.
        """
        stale_run_ids = self.ledger.inputs if shared_digest != self._basis else ()
        output = self.ledger.output
        candidates = sorted({*run_ids, *self.waiting, *stale_run_ids})
        versions = {
            name: table.versions(candidates) for name, table in input_tables.items()
        }
        versions |= dict.fromkeys(missing_shared_inputs, {})
        missing_inputs = {
            run_id: [name for name, by_run in versions.items() if run_id not in by_run]
            for run_id in candidates
        }
        self.waiting = {
            run_id: names for run_id, names in missing_inputs.items() if names
        }
        ready_run_ids = (run_id for run_id in candidates if run_id not in self.waiting)
        self.ledger.expect(
            {
                run_id: shared_digest
                + "".join(by_run[run_id] for by_run in versions.values())
                for run_id in ready_run_ids
            }
        )
        self.ledger.work_off(process_runs)
        self._basis = shared_digest
        StageCache(output, self.waiting).table(
            "waiting_runs",
            lambda: create_local_df(
                output.spark, self.waiting.items(), WAITING_RUNS_SCHEMA
            ).coalesce(1),
        )


def _read_tagged_inbox(
    spark: SparkSession, name: str, inbox: str, schema: Schema, intake: Intake
) -> DataFrame:
    run_id = F.coalesce(
        "run_id",
        run_name_from_path(decode_percent_escapes(F.col("_metadata.file_name"))),
    )
    file_metadata = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    metadata_cols = {"run_id": run_id, "part": F.lit(name), "delivery": file_metadata}
    return read_inbox(spark, inbox, schema, intake).withColumns(metadata_cols)
