"""Parquet tables partitioned by run, where selected partitions can be read without listing files in the others."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ionloom.schemas import Schema, to_ddl
from ionloom.sources import files

# Spark's partition name for rows whose partition column is null or empty.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at `path`, partitioned by the column `by`. A missing table is treated as empty."""

    spark: SparkSession
    path: str
    by: str = "run_id"

    def subfolders(self, values: Iterable[str] | None = None) -> dict[str, str]:
        """Map each existing partition value to its folder name, optionally restricted to `values`."""
        names = (
            files.list_names(self.spark, self.path)
            if files.exists(self.spark, self.path)
            else []
        )
        partitions = {
            unquote(name.partition("=")[2]): name
            for name in names
            if name.startswith(f"{self.by}=")
        }
        return (
            partitions
            if values is None
            else {value: partitions[value] for value in values if value in partitions}
        )

    def read(
        self, schema: StructType | Schema, values: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the partitions for `values`, or by default the whole table, which may be unpartitioned."""
        schema = (
            schema
            if isinstance(schema, StructType)
            else StructType.fromDDL(to_ddl(schema))
        )
        reader = self.spark.read.schema(schema)
        if values is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        elif paths := [
            f"{self.path}/{name}" for name in self.subfolders(values).values()
        ]:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(files.literal_path, paths)).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def versions(self, values: Iterable[str]) -> dict[str, str]:
        """Return a version hash for each partition in `values` that has files. It changes whenever any of them changes."""
        value_by_folder = {
            name: value for value, name in self.subfolders(values).items()
        }
        states_by_value = defaultdict(list)
        for path, state in files.list_file_states_recursive(
            self.spark, [f"{self.path}/{name}" for name in value_by_folder]
        ).items():
            relative_path = path[path.rindex(f"/{self.by}=") + 1 :]
            states_by_value[value_by_folder[relative_path.partition("/")[0]]].append(
                (relative_path, state)
            )
        return {
            value: files.digest(sorted(file_states))
            for value, file_states in states_by_value.items()
        }


def resolve_input_table(
    spark: SparkSession, table: DataFrame | str, schema: Schema
) -> DataFrame:
    """Select and cast the `schema` columns of a job input, given as a DataFrame or a Parquet path."""
    df = (
        spark.read.schema(to_ddl(schema)).parquet(files.literal_path(table))
        if isinstance(table, str)
        else table
    )
    return df.selectExpr(
        *(f"CAST(`{name}` AS {data_type})" for name, data_type in schema.items())
    )
