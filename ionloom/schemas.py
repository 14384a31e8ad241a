"""Schemas of the tables shared between jobs.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _columns_of_type(kind: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, kind)


# Default fragment sub-scores, in run database column order. Additional sub-scores are detected by their `var_` prefix.
FRAGMENT_SUBSCORES = (
    "var_intensity_score",
    "var_intensity_ratio_score",
    "var_log_intensity",
    "var_xcorr_coelution",
    "var_xcorr_shape",
    "var_log_sn_score",
    "var_massdev_score",
    "var_mi_score",
    "var_mi_ratio_score",
    "var_isotope_correlation_score",
    "var_isotope_overlap_score",
)
FRAGMENT_MEASUREMENTS = (
    "area_intensity",
    "total_area_intensity",
    "apex_intensity",
    "total_mi",
    *FRAGMENT_SUBSCORES,
)
CLASSIFIER_INPUTS = (*FRAGMENT_SUBSCORES, "rt_length")
CLASSIFIER_IDS = ("baseline", "confident", "precision_90", "qvalue_cutoff")

# Default peak-group sub-scores. Additional sub-scores are also detected by their `var_` prefix.
PEAKGROUP_SUBSCORES = (
    "var_ms2_library_corr",
    "var_ms2_library_rmsd",
    "var_ms2_norm_rt_score",
    "var_ms2_xcorr_shape",
    "var_ms2_xcorr_coelution",
    "var_ms2_log_sn_score",
    "var_ms1_massdev_score",
    "var_ms1_isotope_correlation",
)

FRAGMENT_KEY = ("run_id", "feature_id", "transition_id")

# Join and window keys. The numeric ID comes first because sort comparisons are fastest on the leading key.
FEATURE_KEY = ["feature_id", "run_id"]
FRAGMENT_ORDER = [*FEATURE_KEY, "transition_id"]
CELL = ["precursor_id", "run_id"]

# Sort order of a run's features and fragment table rows in text output.
FEATURE_ORDER = ["precursor_id", "rt_apex", "feature_id"]
TABLE_ORDER = [*FEATURE_ORDER, "transition_id", "protein_id"]

PROTEINS = {"protein_id": "bigint", "protein_accession": "string", "decoy": "int"}
PEPTIDES = {
    "peptide_id": "bigint",
    **_columns_of_type("string", "unmodified_sequence", "modified_sequence"),
    "decoy": "int",
}
PEPTIDE_PROTEIN_MAPPING = _columns_of_type("bigint", "peptide_id", "protein_id")
PRECURSORS = {
    **_columns_of_type("bigint", "precursor_id", "peptide_id", "charge"),
    **_columns_of_type("double", "precursor_mz", "library_rt"),
    "decoy": "int",
    "is_irt": "boolean",
}
TRANSITIONS = {
    **_columns_of_type("bigint", "transition_id", "precursor_id"),
    "annotation": "string",
    **_columns_of_type("double", "product_mz", "library_intensity"),
}
FEATURES = {
    "feature_id": "bigint",
    "run_id": "string",
    "precursor_id": "bigint",
    **_columns_of_type(
        "double",
        "exp_rt",
        "left_width",
        "right_width",
        "area_intensity",
        *PEAKGROUP_SUBSCORES,
    ),
}
FEATURE_TRANSITIONS = {
    **_columns_of_type("bigint", "feature_id", "transition_id"),
    "run_id": "string",
    **_columns_of_type("double", *FRAGMENT_MEASUREMENTS),
}
# `run_id` is populated on peak-group rows when known, so jobs can read scores for a subset of runs.
IMPORTED_SCORES = {
    "score_level": "string",
    **_columns_of_type("bigint", "feature_id", "peptide_id", "protein_id"),
    "score": "double",
    "peak_rank": "bigint",
    "qvalue": "double",
    "run_id": "string",
}
PEAKS = {
    "run_id": "string",
    **_columns_of_type("int", "cycle_no", "ms_level"),
    "window_id": "bigint",
    **_columns_of_type("double", "rt", "mz", "intensity"),
}
MZML_SPECTRA = {
    "file_path": "string",
    "spectrum_index": "bigint",
    "received_at": "timestamp",
    "spectrum_xml": "string",
}
ISOLATION_WINDOWS = {
    "window_id": "bigint",
    **_columns_of_type("double", "mz_start", "mz_end"),
}
SAMPLE_SHEET = {
    **_columns_of_type("string", "run_id", "sample_group"),
    "relative_amount": "double",
}
MODEL_WEIGHTS = {
    **_columns_of_type("string", "model_id", "feature"),
    **_columns_of_type("double", "mean", "scale", "weight", "intercept"),
}
MODEL_TREES = {
    "model_id": "string",
    **_columns_of_type("int", "tree_no", "node_no"),
    "feature": "string",
    "threshold": "double",
    **_columns_of_type("int", "below", "above"),
    "value": "double",
    "inputs": "array<string>",
}

# Schemas of the delimited files exchanged with external tools, in file column order.
FRAGMENT_TABLE = {
    **_columns_of_type(
        "bigint",
        "feature_id",
        "transition_id",
        "precursor_id",
        "peptide_id",
        "protein_id",
    ),
    **_columns_of_type(
        "double",
        *FRAGMENT_MEASUREMENTS,
        "rt_apex",
        "rt_start",
        "rt_end",
        "peakgroup_score",
        "peakgroup_qvalue",
    ),
    "peakgroup_rank": "bigint",
    "transition_annotation": "string",
    "precursor_charge": "bigint",
    "precursor_mz": "double",
    "decoy": "int",
    **_columns_of_type(
        "string", "unmodified_sequence", "modified_sequence", "protein_accession"
    ),
    **_columns_of_type("double", "peptide_qvalue", "protein_qvalue"),
}
SCORED_FRAGMENT_TABLE = {
    **FRAGMENT_TABLE,
    **_columns_of_type("double", "fragment_score", "fragment_qvalue"),
}
PEAKGROUP_EXPORT = {
    **_columns_of_type("bigint", "feature_id", "precursor_id"),
    "modified_sequence": "string",
    "charge": "bigint",
    "proteins": "string",
    "decoy": "int",
    **_columns_of_type("double", "rt", "intensity", "score", "qvalue"),
}
GLOBAL_TABLE = {
    "protein_id": "bigint",
    "protein_accession": "string",
    "protein_qvalue": "double",
    "peptide_id": "bigint",
    "modified_sequence": "string",
    "peptide_qvalue": "double",
    "decoy": "int",
    "precursor_id": "bigint",
}
TRAINING_TABLE = {
    **_columns_of_type("bigint", "feature_id", "transition_id"),
    **_columns_of_type("double", *FRAGMENT_MEASUREMENTS),
    "precursor_id": "bigint",
    **_columns_of_type("double", "rt_apex", "rt_start", "rt_end"),
    "charge": "bigint",
    "mz": "double",
    "decoy": "int",
}


def without_run_id(schema: Schema) -> dict[str, str]:
    """Return the schema without `run_id`, for per-run files whose name identifies the run."""
    return {name: data_type for name, data_type in schema.items() if name != "run_id"}


def get_subscore_columns(columns: Iterable[str]) -> list[str]:
    """Return the distinct sub-score column names in `columns`, preserving order."""
    return [
        name
        for name in dict.fromkeys(columns)
        if re.fullmatch(r"var_\w+", name, re.ASCII)
    ]


def get_classifier_inputs(columns: Iterable[str]) -> list[str]:
    """Return the fragment classifier's input columns: all sub-scores in `columns`, followed by `rt_length`."""
    return [*get_subscore_columns(columns), "rt_length"]


def build_feature_schema(columns: Iterable[str]) -> dict[str, str]:
    """Return the `features` schema extended with any additional sub-scores in `columns`."""
    return {**FEATURES, **_columns_of_type("double", *get_subscore_columns(columns))}


def with_subscores(schema: Schema, columns: Iterable[str]) -> dict[str, str]:
    """Return the schema with the default fragment sub-scores replaced by the sub-scores in `columns`."""
    subscore_fields = _columns_of_type("double", *get_subscore_columns(columns))
    field_groups = (
        subscore_fields if name in FRAGMENT_SUBSCORES else {name: data_type}
        for name, data_type in schema.items()
    )
    return {
        name: data_type for fields in field_groups for name, data_type in fields.items()
    }
