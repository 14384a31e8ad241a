"""Jobs that re-extract the experiment's features from its peaks and compute their sub-scores.

The fragment jobs return one row per feature and transition of its precursor, including undetected
transitions. Features whose precursor lies outside all isolation windows are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ionloom.operators import fragment_subscores as subscores
from ionloom.operators.assays import windowed_assays
from ionloom.operators.feature_subscores import fragment_evidence, precursor_areas
from ionloom.operators.matching import merge_skewed_duplicates
from ionloom.operators.traces import FEATURE, FRAGMENT, trace_from_peaks
from ionloom.schemas import FRAGMENT_KEY
from ionloom.settings import Extraction
from ionloom.sources.experiment import ExperimentSource, Experiment
from ionloom.staging import stage


def fragment_intensity_scores(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Compute each fragment's area, apex intensity and three intensity sub-scores."""
    traces, _ = _trace_fragments(
        Experiment.of(spark, data), extraction, context=extraction.rt_tolerance
    )
    intensity_columns = ("area_intensity", "apex_intensity", "total_area_intensity")
    score_columns = (
        "var_intensity_score",
        "var_intensity_ratio_score",
        "var_log_intensity",
    )
    return subscores.with_intensity_scores(traces).select(
        *FRAGMENT_KEY, *intensity_columns, *score_columns
    )


def fragment_xcorr_scores(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Compute cross-correlation shape and coelution scores for each fragment against its feature's other traces."""
    traces, _ = _trace_fragments(Experiment.of(spark, data), extraction)
    scored = subscores.with_similarity_scores(
        stage(traces.select(*FRAGMENT, "area_intensity", "points"))
    )
    return scored.select(*FRAGMENT_KEY, "var_xcorr_shape", "var_xcorr_coelution")


def fragment_mi_scores(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Compute mutual information scores for each fragment against its feature's other traces."""
    traces, _ = _trace_fragments(Experiment.of(spark, data), extraction)
    scored = subscores.with_similarity_scores(
        stage(traces.select(*FRAGMENT, "area_intensity", "points"))
    )
    return scored.select(*FRAGMENT_KEY, "var_mi_score", "var_mi_ratio_score")


def fragment_signal_scores(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Score each fragment's mass accuracy and signal-to-noise ratio, with noise estimated per isolation window."""
    experiment = Experiment.of(spark, data)
    traces, _ = _trace_fragments(experiment, extraction)
    scored = subscores.with_signal_scores(
        traces, subscores.window_noise(experiment.peaks)
    )
    return scored.select(
        *FRAGMENT_KEY, "var_massdev_score", "noise", "var_log_sn_score"
    )


def fragment_isotope_scores(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Score each fragment's isotope pattern fit and whether its peak is an isotope of another ion."""
    traces, peaks = _trace_fragments(Experiment.of(spark, data), extraction)
    scored = subscores.with_isotope_scores(
        stage(traces.drop("points")), peaks, extraction.fragment_ppm
    )
    return scored.select(*FRAGMENT_KEY, *subscores.ISOTOPE_SCORES)


def peakgroup_subscores(
    spark: SparkSession,
    data: ExperimentSource,
    *,
    extraction: Extraction = Extraction(),
) -> DataFrame:
    """Aggregate fragment and MS1 evidence into one row of sub-scores per feature."""
    experiment = Experiment.of(spark, data)
    traces, peaks = _trace_fragments(experiment, extraction)
    fragments = subscores.with_similarity_scores(stage(traces))
    ms2_scores = fragment_evidence(
        subscores.with_signal_scores(
            fragments, subscores.window_noise(experiment.peaks)
        )
    )
    ms1_areas = precursor_areas(
        experiment.features, experiment.precursors, peaks, extraction.precursor_ppm
    )
    features = ms2_scores.join(ms1_areas, FEATURE, "left").fillna(0.0, "ms1_area")
    mean_score_columns = ("xcorr_shape", "xcorr_coelution", "massdev", "log_sn")
    return features.select(
        "run_id",
        "feature_id",
        "n_detected",
        "ms2_area",
        "ms1_area",
        "library_cosine",
        *mean_score_columns,
    )


def _trace_fragments(
    experiment: Experiment, extraction: Extraction, context: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the fragment traces and the preprocessed peaks, which can be reused for further matching."""
    assays = stage(windowed_assays(experiment))
    peaks = merge_skewed_duplicates(experiment.peaks)
    return (
        trace_from_peaks(
            experiment.features, assays, peaks, extraction.fragment_ppm, context
        ),
        peaks,
    )
