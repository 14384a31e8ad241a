"""Aggregate confident fragments to one intensity and one retention time per run and precursor."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ionloom.operators.ranking import top_n_per_group, median_by
from ionloom.schemas import CELL
from ionloom.staging import stage


def validate_method(method: str) -> None:
    if not re.fullmatch(r"top[1-9][0-9]*|mean|median|sum", method):
        raise ValueError(
            f"the method must be topN (N >= 1), mean, median or sum, got {method!r}"
        )


def quantify(fragments: DataFrame, method: str) -> DataFrame:
    """Return one row per run and precursor with `intensity`, `rt` and the number of fragments used (`n_fragments`).

    `sum`, `mean` and `median` aggregate the apex intensities of all fragments. `topN` sums the N most
    confident fragments, not the N most intense. Null intensities are ignored: if all are null, the sum
    is 0 and the mean or median is null. `rt` is the median apex retention time of the fragments used.

    `top1` is a special case: it takes the intensity of the most confident fragment with a non-null
    intensity, and the retention time of the most confident fragment overall.
    """
    validate_method(method)
    if method == "top1":
        quantities = _quantify_top_one(fragments)
    elif method.startswith("top"):
        top_n = select_top_fragments(fragments, int(method.removeprefix("top")))
        quantities = top_n.groupBy(*CELL).agg(
            _sum_intensity(), F.median("rt_apex").alias("rt"), _count_fragments()
        )
    else:
        quantities = _quantify_pooled(
            stage(fragments.select(*CELL, "apex_intensity", "rt_apex")), method
        )
    return quantities.select("run_id", "precursor_id", "intensity", "rt", "n_fragments")


def _sum_intensity() -> Column:
    return F.coalesce(F.sum("apex_intensity"), F.lit(0.0)).alias("intensity")


def _count_fragments() -> Column:
    return F.count("*").alias("n_fragments")


def _quantify_pooled(fragments: DataFrame, method: str) -> DataFrame:
    if method == "median":
        median_rts = median_by(fragments, CELL, "rt_apex", "rt", _count_fragments())
        return median_by(fragments, CELL, "apex_intensity", "intensity").join(
            median_rts, CELL
        )
    intensity = (
        _sum_intensity()
        if method == "sum"
        else F.avg("apex_intensity").alias("intensity")
    )
    return median_by(fragments, CELL, "rt_apex", "rt", intensity, _count_fragments())


def _quantify_top_one(fragments: DataFrame) -> DataFrame:
    sort_key = F.struct(*_confidence_order(fragments))
    intensity = F.min_by(
        "apex_intensity", F.when(F.col("apex_intensity").isNotNull(), sort_key)
    ).alias("intensity")
    return fragments.groupBy(*CELL).agg(
        intensity, F.min_by("rt_apex", sort_key).alias("rt"), _count_fragments()
    )


def select_top_fragments(fragments: DataFrame, n: int) -> DataFrame:
    """Return the `n` most confident fragments per run and precursor, with their rank in `place`."""
    validate_method(f"top{n}")
    return top_n_per_group(
        fragments, CELL, _confidence_order(fragments), n, place="place"
    )


def _confidence_order(fragments: DataFrame) -> list[Column]:
    """Return the sort keys: q-value ascending, score descending, then deterministic tiebreakers.

    The q-value column is optional because q-values are non-increasing in the score within a run.
    The score column is optional because tables scored by other tools may not have it.
    """
    sort_keys = {
        "fragment_qvalue": F.col("fragment_qvalue"),
        "fragment_score": -F.col("fragment_score"),
    }
    tiebreakers = [F.col(name) for name in ("rt_apex", "feature_id", "transition_id")]
    return [
        sort_key for name, sort_key in sort_keys.items() if name in fragments.columns
    ] + tiebreakers
