"""Idempotent appends and upserts into plain Parquet, for streams and repeated merges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.schemas import Schema
from ionloom.sources.output import OutputStore, table_writer
from ionloom.sources.split_tables import HIVE_DEFAULT_PARTITION


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch number.

    The cost of a write depends only on its batch. Rewriting a batch overwrites its partition, so
    replaying one after a failure is idempotent.
    """

    output: OutputStore
    name: str
    layout: Schema

    def write(self, df: DataFrame, batch_no: int) -> None:
        writer = table_writer(df.selectExpr(*self.layout))
        self.output.publish(
            f"{self.output.claim(self.name)}/batch_no={batch_no}", writer
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the rows with their `batch_no`, optionally only from batches earlier than `before`."""
        df = self.output.read(self.name, {**self.layout, "batch_no": "bigint"})
        return df if before is None else df.filter(F.col("batch_no") < before)


@dataclass(frozen=True)
class RunPartitionedBatchTable:
    """Like `BatchTable`, but partitioned by run and then batch, so a read lists only the requested runs' folders."""

    output: OutputStore
    name: str
    layout: Schema

    def write(
        self, df: DataFrame, batch_no: int, *, is_clustered: bool = False
    ) -> None:
        self.output.extend(
            self.name, df.selectExpr(*self.layout), batch_no, is_clustered=is_clustered
        )

    def read(
        self, run_ids: Sequence[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the rows with their `batch_no`, optionally filtered to `run_ids` and batches earlier than `before`."""
        partitions = (
            None
            if run_ids is None
            else [run_id or HIVE_DEFAULT_PARTITION for run_id in run_ids]
        )
        df = self.output.read(
            self.name, {**self.layout, "batch_no": "bigint"}, partitions
        )
        return df if before is None else df.filter(F.col("batch_no") < before)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table stored as consecutive batches of changes, resolved to the latest record per key.

    Every `period`-th batch is a full snapshot, so a read never scans more than `period` batches.
    """

    batches: BatchTable
    key: Sequence[str]
    period: int = 20

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        if batch_no and batch_no % self.period == 0:
            updates_df = df.selectExpr(*self.batches.layout, f"{batch_no} AS batch_no")
            df = self._newest(
                self.read(before=batch_no)
                .withColumn("batch_no", F.lit(0))
                .unionByName(updates_df)
            )
        self.batches.write(df, batch_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before batch `before`."""
        df = self.batches.read(before)
        latest_batch_no = df.agg(F.max("batch_no")).first()[0] or 0
        return self._newest(
            df.filter(
                F.col("batch_no") >= latest_batch_no - latest_batch_no % self.period
            )
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch_no").alias(name)
            for name in self.batches.layout
            if name not in self.key
        ]
        return (
            df.groupBy(*self.key).agg(*latest_values).selectExpr(*self.batches.layout)
        )
