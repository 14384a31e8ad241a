"""Read and write tables in a job's output folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ionloom.schemas import Schema
from ionloom.sources import files
from ionloom.sources.delimited import SEPARATORS, TEXT_OPTIONS, format_delimited_line
from ionloom.sources.split_tables import PartitionedTable
from ionloom.staging import new_scratch_path

log = logging.getLogger(__name__)


class OutputStore:
    """A store of named tables under one root folder.

    Each table is a folder of part files. If `by` is given, the table is partitioned by that column,
    usually the run ID; a large run is written by many tasks, while small runs share a task.

    When a table or partition is overwritten, the old data stays in place until the new data is fully
    written. Output from earlier jobs is then archived under `_replaced`. Paths that this library did
    not create are never modified.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (folder or new_scratch_path(spark, "output")).rstrip("/")
        self._made_here: set[str] = set()

    def path(self, name: str, extension: str = "parquet") -> str:
        return f"{self.folder}/{name}.{extension}"

    def claim(self, name: str, extension: str = "parquet") -> str:
        """Reserve and return a table's path for writing. Raises if it exists but was not created by this library."""
        path = self.path(name, extension)
        marker_path = f"{self.folder}/_tables/{name}_{extension}"
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} was not written by this library; choose another output folder"
                )
            files.write_text(self.spark, marker_path, "")
        return path

    def split(self, name: str, by: str = "run_id") -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), by)

    def read(
        self,
        name: str,
        schema: StructType | Schema,
        values: Iterable[str] | None = None,
        by: str = "run_id",
    ) -> DataFrame:
        """Read a Parquet table, or only the partitions for `values` of `by`. A missing table reads as empty."""
        return self.split(name, by).read(schema, values)

    def write(
        self,
        name: str,
        rows: DataFrame,
        by: str | None = None,
        *,
        is_clustered: bool = False,
    ) -> DataFrame:
        """Write `rows` as a Parquet table and return a DataFrame that reads it back."""
        self.publish(self.claim(name), table_writer(rows, by, is_clustered))
        return self.read(name, rows.schema)

    def report(self, name: str, rows: DataFrame, message: str) -> DataFrame:
        """Write a table of issues and, if it is not empty, log a warning with the row count and `message`."""
        return self.warn(name, self.write(name, rows), message)

    def warn(self, name: str, stored: DataFrame, message: str) -> DataFrame:
        if count := stored.count():
            log.warning("%d %s; see %s", count, message, self.path(name))
        return stored

    def replace(
        self,
        name: str,
        rows: DataFrame,
        values: Sequence[str],
        by: str = "run_id",
        *,
        is_clustered: bool = False,
    ) -> DataFrame:
        """Overwrite the partitions for `values` of `by` with `rows`, and return the stored rows.

        Files in other partitions are neither modified nor listed.
        """
        self._publish_subfolders(
            self.claim(name), table_writer(rows, by, is_clustered), by, values
        )
        return self.read(name, rows.schema, values, by)

    def extend(
        self, name: str, rows: DataFrame, batch_no: int, *, is_clustered: bool = False
    ) -> None:
        """Append `rows` as a `batch_no` subpartition of each run. Writing the same batch again overwrites it."""
        table_path = self.claim(name)
        temp_path = self._draft(table_writer(rows, "run_id", is_clustered))
        partitions = PartitionedTable(self.spark, temp_path).subfolders().values()
        files.run_in_parallel(
            lambda folder: self._put(
                f"{temp_path}/{folder}", f"{table_path}/{folder}/batch_no={batch_no}"
            ),
            partitions,
        )
        files.remove_job_folder(self.spark, temp_path)

    def keep_only(self, name: str, values: Collection[str], by: str = "run_id") -> None:
        """Drop all partitions whose `by` value is not in `values`, archiving them as an overwrite would."""
        if stale_partitions := [
            folder
            for value, folder in self.split(name, by).subfolders().items()
            if value not in values
        ]:
            table_path = self.claim(name)
            files.run_in_parallel(
                self._retire, [f"{table_path}/{folder}" for folder in stale_partitions]
            )

    def export(
        self,
        name: str,
        rows: DataFrame,
        *,
        order: Sequence[str] = (),
        by: str | None = None,
        only: Sequence[str] | None = None,
        extension: str = "tsv",
        header: Sequence[str] | None = None,
        is_clustered: bool = False,
    ) -> None:
        """Export `rows` as delimited text, sorted by `order` across the part files in file name order.

        Each part file starts with `header`, which defaults to the upper-cased column names. If `only` is
        given, only those partitions of `by` are overwritten. Sorting evaluates the last stage of `rows`
        twice. An `extension` ending in ".gz" enables gzip compression.
        """
        path = self.claim(name, extension)
        if order:
            rows = rows.orderBy(by, *order) if by else rows.orderBy(*order)
        rows = rows.toDF(
            *(
                header
                or [
                    column if column == by else column.upper()
                    for column in rows.columns
                ]
            )
        )
        base_extension = extension.removesuffix(".gz")
        codec = "gzip" if extension.endswith(".gz") else "none"
        options = {
            **TEXT_OPTIONS,
            "sep": SEPARATORS[extension],
            "extension": base_extension,
            "compression": codec,
        }
        writer = (
            table_writer(rows, by, is_clustered or bool(order))
            .format("csv")
            .options(**options)
        )
        if only is None:
            self.publish(path, writer)
        else:
            self._publish_subfolders(path, writer, by, only)

    def export_lines(
        self, name: str, tables: Mapping[str, DataFrame], header: Sequence[str]
    ) -> None:
        """Write a TSV table from sorted, preformatted `text` lines, keyed by subfolder ("" for the table root).

        Spark sees only a single column, so wide tables add no query planning overhead.
        """
        path = self.claim(name, "tsv")
        temp_path = self._draft_path()
        header_line = f"{format_delimited_line(header, 'tsv')}\n"
        is_first_in_partition = F.monotonically_increasing_id() == F.shiftleft(
            F.spark_partition_id().cast("long"), 33
        )
        text = F.when(
            is_first_in_partition, F.concat(F.lit(header_line), "text")
        ).otherwise(F.col("text"))
        for subfolder, lines_df in tables.items():
            lines_df.select(text).write.option("maxRecordsPerFile", 0).text(
                f"{temp_path}/{subfolder}", compression="none"
            )
        for part_path, state in files.list_file_states(
            self.spark, temp_path, "txt"
        ).items():
            if not state.size:
                files.write_text(self.spark, part_path, header_line)
            files.move(self.spark, part_path, f"{part_path.removesuffix('txt')}tsv")
        files.write_text(self.spark, f"{temp_path}/_SUCCESS", "")
        self._put(temp_path, path)

    def publish(self, path: str, writer: DataFrameWriter) -> None:
        """Save the output of `writer` to `path`, which must be a table reserved with `claim` or a folder inside one."""
        if files.exists(self.spark, path):
            self._put(self._draft(writer), path)
        else:
            writer.save(path)
            self._made_here.add(path)

    def _put(self, temp_path: str, path: str) -> None:
        if files.exists(self.spark, path):
            self._retire(path)
        files.move(self.spark, temp_path, path)
        self._made_here.add(path)

    def _publish_subfolders(
        self, table_path: str, writer: DataFrameWriter, by: str, values: Sequence[str]
    ) -> None:
        if not files.exists(self.spark, table_path):
            self.publish(table_path, writer)
            self._made_here.update(
                f"{table_path}/{name}"
                for name in self._subfolders(table_path, by).values()
            )
            return
        temp_path = self._draft(writer)
        old_partitions = self._subfolders(table_path, by)
        new_partitions = self._subfolders(temp_path, by)

        def replace_partition(value: str) -> None:
            if value in old_partitions:
                self._retire(f"{table_path}/{old_partitions[value]}")
            if value in new_partitions:
                files.move(
                    self.spark,
                    f"{temp_path}/{new_partitions[value]}",
                    f"{table_path}/{new_partitions[value]}",
                )
                self._made_here.add(f"{table_path}/{new_partitions[value]}")

        files.run_in_parallel(replace_partition, {*values, *new_partitions})
        files.remove_job_folder(self.spark, temp_path)

    def _draft(self, writer: DataFrameWriter) -> str:
        writer.save(path := self._draft_path())
        return path

    def _draft_path(self) -> str:
        return f"{self.folder}/_drafts/{uuid.uuid4().hex}"

    def _retire(self, path: str) -> None:
        """Archive `path`, or delete it if it is intermediate output of the current job (e.g. from a stream)."""
        if path in self._made_here:
            files.remove_job_folder(self.spark, path)
        else:
            timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%f")
            files.move(
                self.spark,
                path,
                f"{self.folder}/_replaced{path.removeprefix(self.folder)}@{timestamp}",
            )

    def _subfolders(self, table_path: str, by: str) -> dict[str, str]:
        return PartitionedTable(self.spark, table_path, by).subfolders()


def table_writer(
    rows: DataFrame, by: str | None = None, is_clustered: bool = False
) -> DataFrameWriter:
    """Return a Parquet writer, partitioned by `by` if given.

    Rows not already clustered by that column are rebalanced, which avoids one file per task and
    partition value without sending a whole run to a single task. Partitioned tables are the large
    ones, so they use Zstandard compression unless the session configures a codec.
    """
    if by and not is_clustered:
        rows = rows.hint("rebalance", by)
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return (
        rows.write.partitionBy(by).option("compression", codec) if by else rows.write
    ).format("parquet")
