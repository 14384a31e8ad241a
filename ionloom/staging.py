"""Materialization of reused intermediate results, and size-checked broadcasts.

Intermediate tables are staged as Parquet files under the cluster's `spark.checkpoint.dir`.
They survive executor loss, later scans benefit from column pruning, and the planner sees
their actual size when it picks a join strategy.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ionloom.schemas import Schema, to_ddl
from ionloom.sources.files import get_hadoop_path, literal_path, remove_job_folder

ROWS_PER_TASK = "spark.ionloom.rowsPerTask"
MAX_BROADCAST_ROWS = "spark.ionloom.maxBroadcastRows"
BYTES_PER_TASK = "spark.ionloom.bytesPerTask"
_DEFAULT_LIMITS = {
    ROWS_PER_TASK: 100_000,
    MAX_BROADCAST_ROWS: 100_000,
    BYTES_PER_TASK: 32 << 20,
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_UNKNOWN_SIZE = (1 << 63) - 1
# A row stored in Parquet, or projected to keys and a score, is about a quarter of its size in a full-row shuffle.
_PARTITION_SIZE_FRACTION = 0.25
# More partitions create too many tiny shuffle blocks, so only the session's own partition count may exceed this cap.
_MAX_PARTITIONS = 20_000
# Writer options for large staged tables. Parquet v2 delta-encodes adjacent IDs.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scratch_folders: dict[tuple[str, str], str] = {}
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Return the session's `ROWS_PER_TASK`, `BYTES_PER_TASK` or `MAX_BROADCAST_ROWS`. These never affect results."""
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's partition count, for shuffles that precede expensive work and that AQE must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count for expensive work on `rows`: one task per `BYTES_PER_TASK` of input files.

    The result is at least the session's shuffle partition count, which is also the fallback if the size is unknown.
    """
    spark = rows.sparkSession
    return max(
        get_shuffle_partitions(spark),
        math.ceil(_estimate_input_bytes(rows) / get_size_limit(spark, BYTES_PER_TASK)),
    )


def _estimate_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. If unset, one is created only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ionloom-")
    file_system, hadoop_path = get_hadoop_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch folder, which is created on demand and deleted on exit."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _scratch_folders:
        folder = f"{shared_folder}/ionloom-{uuid.uuid4().hex}"
        file_system, hadoop_path = get_hadoop_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _scratch_folders[cache_key] = folder
    return f"{_scratch_folders[cache_key]}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        # When contexts overlap across threads, only the one that enabled the setting restores it.
        if previous_value != "true":
            spark.conf.set(setting, previous_value)


@contextmanager
def defaulting(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily set `setting` to `value`, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap input splits at `BYTES_PER_TASK` within this context, for tasks that sort their entire input."""
    return defaulting(
        spark,
        "spark.sql.files.maxPartitionBytes",
        get_size_limit(spark, BYTES_PER_TASK),
    )


def estimate_shuffle_partitions(*tables: DataFrame) -> int:
    """Estimate how many partitions of the target size are needed to shuffle the input files of `tables`."""
    n_partitions = math.ceil(
        sum(map(_estimate_input_bytes, tables))
        / _target_partition_bytes(tables[0].sparkSession)
    )
    return min(n_partitions, _MAX_PARTITIONS)


def _target_partition_bytes(spark: SparkSession) -> int:
    return math.ceil(get_size_limit(spark, BYTES_PER_TASK) * _PARTITION_SIZE_FRACTION)


@contextmanager
def sized_shuffles(*tables: DataFrame) -> Iterator[None]:
    """Scale the shuffle partition count within this context to the input file size of `tables`.

    AQE only coalesces partitions, and does so by compressed size, so tasks would otherwise grow with the input until
    they spill. Skewed join keys are still split, and values set by the session or an outer context take precedence.
    """
    spark = tables[0].sparkSession
    n_tasks = max(get_shuffle_partitions(spark), estimate_shuffle_partitions(*tables))
    with defaulting(spark, _INITIAL_PARTITION_NUM_KEY, n_tasks), defaulting(
        spark, _ADVISORY_PARTITION_SIZE_KEY, _target_partition_bytes(spark)
    ):
        yield


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write in this context finishes, without waiting for garbage collection."""
    return switched_on(spark, _SHUFFLE_CLEANUP_KEY)


def stage(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Eagerly materialize `rows` and return a scan of the result. `options` are passed to the Parquet writer."""
    return _write_and_reload(
        rows, rows.write.options(**(options or {})), _new_stage_path(rows.sparkSession)
    )


def stage_partitioned(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Stage `rows` partitioned by `partition_cols`, so that filters on these columns get partition pruning."""
    writer = rows.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    return _write_and_reload(rows, writer, _new_stage_path(rows.sparkSession)).select(
        *rows.columns
    )


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage `rows` and return the staged table with its row count, counting only rows matching `condition` if given."""
    staged_df = stage(rows)
    return (
        staged_df,
        (staged_df if condition is None else staged_df.where(condition)).count(),
    )


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_df` and delete any intermediate tables that it staged."""
    path = _new_stage_path(spark)
    with short_lived_stages(spark):
        df = build_df()
        return _write_and_reload(df, df.write, path)


def _new_stage_path(spark: SparkSession) -> str:
    active_folder = _stage_folder.get()
    return (
        f"{active_folder}/{uuid.uuid4().hex}"
        if active_folder
        else new_scratch_path(spark, "stage")
    )


def _write_and_reload(rows: DataFrame, writer: DataFrameWriter, path: str) -> DataFrame:
    with enable_shuffle_cleanup(rows.sparkSession):
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


class StageFolder:
    """A scratch folder for staged tables that are deleted together."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "stages")

    @contextmanager
    def receiving(self) -> Iterator[None]:
        """Write all tables staged within this context to this folder."""
        token = _stage_folder.set(self._path)
        try:
            yield
        finally:
            _stage_folder.reset(token)

    def remove(self) -> None:
        remove_job_folder(self._spark, self._path)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged within this context on exit, so that they do not accumulate over many batches."""
    folder = StageFolder(spark)
    try:
        with folder.receiving():
            yield
    finally:
        folder.remove()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that one uses the cluster while another waits, and return their results.

    Steps inherit the caller's staging folder. The first failure is raised only after all steps have finished.
    """
    with enable_shuffle_cleanup(spark), ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def fits_broadcast(stored_df: DataFrame) -> bool:
    """Return whether a materialized table, which is cheap to count, has at most `MAX_BROADCAST_ROWS` rows."""
    return stored_df.count() <= get_size_limit(
        stored_df.sparkSession, MAX_BROADCAST_ROWS
    )


def stage_lookup_table(rows: DataFrame) -> DataFrame:
    """Stage a narrow table that is expected to be small, and add a broadcast hint if it passes `fits_broadcast`."""
    staged_df = stage(rows)
    return F.broadcast(staged_df) if fits_broadcast(staged_df) else staged_df


def create_local_df(
    spark: SparkSession, records: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local records that Spark can scan without starting Python workers."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, record)) for record in records], to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def collect_run_ids(rows: DataFrame, column: str = "run_id") -> list[str]:
    """Collect the distinct run IDs in `rows`, in code-point order. The result is small: one name per acquisition."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())
