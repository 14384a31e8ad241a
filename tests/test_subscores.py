from collections import Counter

import numpy as np
import pytest
from ionloom.plans import subscores
from ionloom.schemas import FEATURES, ISOLATION_WINDOWS, PEAKS, PRECURSORS, TRANSITIONS
from tests import brute_force
from tests.comparison import run_sql

TRACES_SCHEMA = {
    "run_id": "string",
    **dict.fromkeys(["precursor_id", "feature_id", "transition_id"], "bigint"),
    "area_intensity": "double",
    "points": "array<struct<cycle_no: int, intensity: double>>",
}


def find_best_alignment(x: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    correlations = np.correlate(
        (x - x.mean()) / x.std(), (y - y.mean()) / y.std(), "full"
    ) / len(x)
    lags = np.abs(np.arange(1 - len(x), len(x)))
    return correlations.max(), lags[correlations >= correlations.max() - 1e-9].min()


def mutual_information(x: np.ndarray, y: np.ndarray) -> float:
    joint_counts = Counter(zip(x, y)).items()
    return sum(
        n / len(x) * np.log2(n * len(x) / ((x == a).sum() * (y == b).sum()))
        for (a, b), n in joint_counts
    )


def brute_force_similarity(traces: np.ndarray, trace_index: int) -> list[float]:
    """Return the shape, coelution and mutual information scores for one trace of a feature, or NaN where undefined."""
    nonzero_cycles = np.flatnonzero(traces.any(axis=0))
    if len(nonzero_cycles) == 0 or len(traces) == 1:
        return [np.nan] * 3
    traces = traces[:, nonzero_cycles[0] : nonzero_cycles[-1] + 1]
    other_traces = np.delete(traces, trace_index, axis=0)
    alignments = [
        find_best_alignment(traces[trace_index], other)
        for other in other_traces
        if np.ptp(other) and np.ptp(traces[trace_index])
    ]
    mi_score = np.mean(
        [mutual_information(traces[trace_index], other) for other in other_traces]
    )
    return [*(np.mean(alignments, axis=0) if alignments else [np.nan] * 2), mi_score]


def test_isotope_patterns_fit_targets_better_than_decoys(spark, sample_data):
    labels = run_sql(
        "SELECT feature_id, decoy FROM features JOIN precursors USING (precursor_id)",
        sample_data,
    )
    scored = (
        subscores.fragment_isotope_scores(spark, sample_data)
        .toPandas()
        .merge(labels.to_pandas())
        .dropna()
    )
    assert scored.var_isotope_correlation_score.between(-1, 1).all()
    assert scored.var_isotope_overlap_score.between(0, 1).all()
    assert (
        brute_force.roc_area(scored.var_isotope_correlation_score, 1 - scored.decoy)
        > 0.6
    )
