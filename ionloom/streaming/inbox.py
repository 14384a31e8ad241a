"""Read an inbox folder of Parquet files as a stream."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ionloom.functions.columns import nan_to_null
from ionloom.schemas import Schema, to_ddl
from ionloom.settings import Intake
from ionloom.sources.output import OutputStore
from ionloom.staging import short_lived_stages, limit_split_size

BatchHandler = Callable[[DataFrame, int], None]


def read_inbox(
    spark: SparkSession, inbox: str, schema: Schema, intake: Intake
) -> DataFrame:
    """Stream the files under `inbox` recursively, oldest first, with an explicit schema and NaN converted to null."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": intake.files_per_batch,
    }
    return nan_to_null(
        spark.readStream.schema(to_ddl(schema)).options(**options).parquet(inbox)
    )


def drain(
    stream_df: DataFrame,
    output: OutputStore,
    name: str,
    batch_handler: BatchHandler,
    intake: Intake,
    mode: str = "append",
    idle: Callable[[], None] | None = None,
) -> None:
    """Run a streaming query that calls `batch_handler` on each micro-batch, using the checkpoint `name`.

    An interrupted batch is replayed after a restart, so `batch_handler` must be idempotent.
    In polling mode, `idle` is also called once per interval, but never while a batch is running.
    """
    batch_lock = Lock()

    def process_batch_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
        with batch_lock, short_lived_stages(output.spark):
            batch_handler(batch_df, batch_no)

    trigger = (
        {"processingTime": f"{intake.poll_seconds} seconds"}
        if intake.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", output.claim(name, "checkpoint")
    )
    with limit_split_size(stream_df.sparkSession):
        query = (
            writer.foreachBatch(process_batch_with_cleanup).trigger(**trigger).start()
        )
        try:
            while (
                idle
                and intake.poll_seconds
                and not query.awaitTermination(intake.poll_seconds)
            ):
                with batch_lock, short_lived_stages(output.spark):
                    idle()
            query.awaitTermination()
        finally:
            query.stop()
