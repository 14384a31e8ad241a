"""Aggregate precursor intensities into protein group quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ionloom.functions.columns import concat_distinct
from ionloom.operators.ranking import median_by
from ionloom.staging import stage_lookup_table, stage


def compute_protein_quantities(cells: DataFrame) -> DataFrame:
    """Roll matrix cells (`protein`, `precursor`, `run_id`, `intensity`) up to one row per protein group and run.

    Precursors with the same set of proteins form a group. Each positive intensity is normalized by its
    precursor's median across runs, so ratios are comparable regardless of which precursors a run contains.
    A run's median ratio is its `run_factor`. A group's intensity is its median ratio in the run, divided by
    that factor and multiplied by the sum of all its precursors' medians.
    """
    positive_cells = cells.filter(F.nanvl("intensity", F.lit(0.0)) > 0)
    intensities = positive_cells.groupBy("precursor", "run_id").agg(
        F.max("intensity").alias("intensity")
    )
    intensities = stage(
        intensities.withColumn(
            "typical", F.median("intensity").over(Window.partitionBy("precursor"))
        )
    )

    # Group names can be very long, so cells are keyed by the name's MD5 hash instead.
    group_names = positive_cells.groupBy("precursor").agg(
        concat_distinct("protein").alias("protein_group")
    )
    precursor_medians = intensities.groupBy("precursor").agg(
        F.max("typical").alias("typical")
    )
    precursors = stage(
        group_names.join(precursor_medians, "precursor").withColumn(
            "group", F.md5("protein_group")
        )
    )
    groups = precursors.groupBy("group", "protein_group").agg(
        F.sum("typical").alias("level")
    )
    ratios = intensities.join(precursors.select("precursor", "group"), "precursor")
    ratios = stage(
        ratios.select(
            "group", "run_id", (F.col("intensity") / F.col("typical")).alias("ratio")
        )
    )

    run_factors = stage_lookup_table(
        median_by(ratios, ["run_id"], "ratio", "run_factor")
    )
    group_ratios = median_by(
        ratios,
        ["group", "run_id"],
        "ratio",
        "ratio",
        F.count("*").alias("n_precursors"),
    )
    return (
        group_ratios.join(run_factors, "run_id")
        .join(groups, "group")
        .selectExpr(
            "protein_group",
            "run_id",
            "n_precursors",
            "run_factor",
            "ratio / run_factor * level AS intensity",
        )
    )
