"""Half-open ranges within documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(df: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping or adjacent ranges (`start`, `end`) within each document, identified by `key_cols`.

    Returns one row per document with the sorted `spans` and their total length, `covered`.
    """
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.groupBy(*key_cols, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*key_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("covered"),
        )
    )
