"""Per-run profiling of the classifier inputs, to detect runs whose scores may be unreliable."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.schemas import get_classifier_inputs

log = logging.getLogger(__name__)

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def zero_counts(rows: DataFrame) -> DataFrame:
    """Count zeros and nulls per run for each input column and the label. Nulls do not count as zero."""
    count_exprs = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS n_rows, count_if({name} = 0) AS n_zero,"
        f" count(*) - count({name}) AS n_missing)"
        for name in (*get_classifier_inputs(rows.columns), "target")
        if name in rows.columns
    )
    per_run = rows.groupBy("run_id").agg(
        F.expr(f"array({count_exprs})").alias("columns")
    )
    return per_run.select("run_id", F.inline("columns")).withColumn(
        "all_zero", F.expr("n_zero = n_rows")
    )


def warn_about_zero_inputs(*tables: DataFrame) -> None:
    """Log one warning for each run in which an input column or the label is all zeros in any of the tables."""
    counts = reduce(DataFrame.union, map(zero_counts, tables))
    for row in (
        counts.filter("all_zero")
        .groupBy("run_id")
        .agg(F.collect_list("column_name"))
        .collect()
    ):
        log.warning(
            "run %r: %s zero throughout, so its scores are doubtful",
            row[0],
            ", ".join(sorted(row[1])),
        )


def compute_input_quantiles(rows: DataFrame, rank_error: float) -> DataFrame:
    """Compute the non-null count and five approximate quantiles per run, label and input, using a mergeable sketch."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    # Merging sketches from many tasks loosens the error bound, so each is built with four times the accuracy.
    accuracy = int(4 / rank_error)
    profile_exprs = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS n_values,"
        f" percentile_approx({name}, array({probabilities}), {accuracy}) AS quantiles)"
        for name in get_classifier_inputs(rows.columns)
    )
    per_class = rows.groupBy("run_id", "target").agg(
        F.expr(f"array({profile_exprs})").alias("inputs")
    )
    return (
        per_class.select("run_id", "target", F.inline("inputs"))
        .filter("n_values > 0")
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
