"""Alignment through intermediate runs, for runs that share no analytes with the reference run.

Runs are aligned iteratively in breadth-first order, starting from the reference run. An analyte's *reference
time* is its median aligned retention time over the runs aligned so far. Each remaining run is fitted to the
reference times of its analytes, which implicitly composes the mappings along the chain. Runs are only joined
to this one row per analyte, which avoids pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ionloom.functions.statistics import least_squares_line
from ionloom.operators.alignment import select_reference_run, with_aligned_rt
from ionloom.staging import create_local_df, stage

CHAINED_MAPPINGS_SCHEMA = {
    "run_id": "string",
    "depth": "int",
    "n_anchors": "bigint",
    "slope": "double",
    "intercept": "double",
}
_IDENTITY_MAPPING = (0, 1.0, 0.0)


def fit_chained_mappings(
    best_targets_df: DataFrame,
    analyte_key: Sequence[str],
    run_ids: Sequence[str],
    min_anchors: int = 2,
) -> DataFrame:
    """Fit a linear mapping from each run to the reference run, recording the iteration that aligned it as `depth`.

    `best_targets_df` is the staged output of `best_targets`. A fit needs at least two distinct anchor times.
    Runs with fewer than `min_anchors` anchors are deferred, because a poor fit would propagate its error to all
    downstream runs. If an iteration would defer every run, those with the most anchors are accepted.
    The reference run has depth 0. Unreachable runs get the identity mapping and a null depth.
    """
    spark = best_targets_df.sparkSession
    reference_run = select_reference_run(best_targets_df)
    analyte_key = list(analyte_key)
    aligned_runs = (
        {} if reference_run is None else {reference_run: (0, *_IDENTITY_MAPPING)}
    )
    rt_df = best_targets_df.select("run_id", *analyte_key, "rt")
    for depth in count(1):
        if len(aligned_runs) == len(run_ids):
            break
        mappings = create_local_df(
            spark,
            [(run_id, *mapping) for run_id, mapping in aligned_runs.items()],
            CHAINED_MAPPINGS_SCHEMA,
        )
        pending_df = rt_df.join(mappings, "run_id", "anti")
        # Analytes absent from all pending runs can no longer be anchors, so prune them periodically on long chains.
        if depth > 2 and depth.bit_count() == 1:
            rt_df = stage(
                rt_df.join(
                    pending_df.select(*analyte_key).distinct(), analyte_key, "semi"
                )
            )
        reference_rts = (
            with_aligned_rt(rt_df, mappings)
            .groupBy(*analyte_key)
            .agg(F.median("aligned_rt").alias("reference"))
        )
        slope, intercept = least_squares_line("rt", "reference")
        fits = (
            pending_df.join(reference_rts, analyte_key)
            .groupBy("run_id")
            .agg(F.count("*"), slope.alias("slope"), intercept)
        )
        if not (valid_fits := fits.filter("slope IS NOT NULL").collect()):
            break
        required_anchors = min(
            min_anchors, max(n_anchors for _, n_anchors, *_ in valid_fits)
        )
        aligned_runs |= {
            run_id: (depth, n_anchors, *coeffs)
            for run_id, n_anchors, *coeffs in valid_fits
            if n_anchors >= required_anchors
        }
    return create_local_df(
        spark,
        [
            (run_id, *aligned_runs.get(run_id, (None, *_IDENTITY_MAPPING)))
            for run_id in run_ids
        ],
        CHAINED_MAPPINGS_SCHEMA,
    )
