"""Label error detection with confident learning (Northcutt et al. 2021).

Most target fragments belong to false peak groups, so the label `target` is noisy by design. Input
DataFrames must have that label and `probability`, the predicted probability of being a target. They
are scanned twice, so pass a staged table or a projection of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.operators.ranking import with_row_number
from ionloom.staging import stage_lookup_table

LABELS = (0, 1)


def _class_probability(label: int) -> Column:
    return F.col("probability") if label else 1 - F.col("probability")


def _class_thresholds() -> list[Column]:
    """Return one threshold per class: the mean probability of that class among the rows labelled with it."""
    class_probs = [
        F.when(F.col("target") == label, _class_probability(label)) for label in LABELS
    ]
    # Cap at the maximum: floating-point error can push the mean of equal values slightly above them.
    return [
        F.least(F.avg(prob), F.max(prob)).alias(f"threshold_{label}")
        for label, prob in zip(LABELS, class_probs)
    ]


def _infer_label(thresholds: Sequence[Column]) -> Column:
    """Return the class whose threshold the row meets: the more probable one if it meets both, null if neither."""
    meets_decoy, meets_target = (
        _class_probability(label) >= thresholds[label] for label in LABELS
    )
    return (
        F.when(
            meets_decoy & meets_target,
            (_class_probability(1) > _class_probability(0)).cast("int"),
        )
        .when(meets_target, 1)
        .when(meets_decoy, 0)
    )


def compute_confident_joint(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows by given and inferred label. Return four rows per group, each with the inferred class's threshold."""
    threshold_names = [f"threshold_{label}" for label in LABELS]
    thresholds = [F.col(name) for name in threshold_names]
    with_thresholds = df.join(
        stage_lookup_table(df.groupBy(*by).agg(*_class_thresholds())), list(by)
    )
    cells = [
        F.struct(
            F.lit(given).alias("given_label"),
            F.lit(inferred).alias("inferred_label"),
            F.count_if(
                (F.col("target") == given) & (F.col("inferred") == inferred)
            ).alias("n_rows"),
            thresholds[inferred].alias("threshold"),
        )
        for given in LABELS
        for inferred in LABELS
    ]
    grouped = with_thresholds.withColumn("inferred", _infer_label(thresholds)).groupBy(
        *by, *threshold_names
    )
    return grouped.agg(F.array(*cells).alias("joint")).select(*by, F.inline("joint"))


def flag_label_issues(df: DataFrame) -> DataFrame:
    """Add `is_issue`: whether the label inferred with global thresholds differs from the given label."""
    thresholds = [
        F.lit(value).cast("double") for value in df.agg(*_class_thresholds()).first()
    ]
    return df.withColumn(
        "is_issue",
        F.coalesce(_infer_label(thresholds) != F.col("target"), F.lit(False)),
    )


def rank_label_issues(df: DataFrame) -> DataFrame:
    """Return the fragments with label issues, ranked by ascending self-confidence within each given label."""
    self_confidence = (
        F.when(F.col("target") == 1, _class_probability(1))
        .otherwise(_class_probability(0))
        .alias("self_confidence")
    )
    issues = flag_label_issues(df).filter("is_issue")
    issues = issues.select(
        "run_id", "feature_id", "transition_id", "target", self_confidence
    )
    return with_row_number(
        issues,
        ["target"],
        ["self_confidence", "feature_id", "transition_id"],
        "issue_rank",
    )
