"""Imported or computed confidence scores for peak groups, peptides and proteins."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scores:
    """Peak group, peptide and protein score tables, each with one row per id.

    `peakgroups` has `feature_id`, `peakgroup_score`, `peakgroup_qvalue` and `peakgroup_rank`;
    `peptides` has `peptide_id` and `peptide_qvalue`; `proteins` has `protein_id` and `protein_qvalue`.
    """

    peakgroups: DataFrame
    peptides: DataFrame
    proteins: DataFrame

    @classmethod
    def imported(cls, imported_scores: DataFrame) -> Scores:
        """The scores that came with the run databases. Reading them fails if an id has two different rows."""
        return cls._named(
            _deduplicate_level_scores(imported_scores, "peakgroup", "feature_id"),
            _deduplicate_level_scores(imported_scores, "peptide", "peptide_id"),
            _deduplicate_level_scores(imported_scores, "protein", "protein_id"),
        )

    @classmethod
    def computed(
        cls, peakgroups: DataFrame, peptides: DataFrame, proteins: DataFrame
    ) -> Scores:
        """Build from `ionloom.operators.peakgroups` output. Peak groups are scored independently, so all get rank 1."""
        return cls._named(
            peakgroups.withColumn("peak_rank", F.lit(1).cast("bigint")),
            peptides,
            proteins,
        )

    @classmethod
    def _named(
        cls, peakgroups: DataFrame, peptides: DataFrame, proteins: DataFrame
    ) -> Scores:
        return cls(
            peakgroups.selectExpr(
                "feature_id",
                "score AS peakgroup_score",
                "qvalue AS peakgroup_qvalue",
                "peak_rank AS peakgroup_rank",
            ),
            peptides.selectExpr("peptide_id", "qvalue AS peptide_qvalue"),
            proteins.selectExpr("protein_id", "qvalue AS protein_qvalue"),
        )


def _deduplicate_level_scores(
    imported_scores: DataFrame, level: str, key: str
) -> DataFrame:
    """Deduplicate one level's scores by `key`, checking in the same aggregation that duplicates are identical."""
    value_cols = ("score", "peak_rank", "qvalue")
    row_hash = "xxhash64({})".format(
        ", ".join(f"{name}, isnull({name})" for name in value_cols)
    )
    deduplicated = (
        imported_scores.filter((F.col("score_level") == level) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            *(F.first(name).alias(name) for name in value_cols),
            F.expr(f"min({row_hash}) = max({row_hash})").alias("_agree"),
        )
    )
    error_message = F.format_string(
        f"{key} %s has two different {level} score rows", key
    )
    return deduplicated.filter(F.assert_true("_agree", error_message).isNull()).drop(
        "_agree"
    )
