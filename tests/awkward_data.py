"""Build a copy of a sample experiment with the edge cases that the table schemas allow.

The injected anomalies, run names and accessions are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path

import duckdb

from ionloom.schemas import FRAGMENT_SUBSCORES, PEAKGROUP_SUBSCORES

ODD_RUN_NAMES = {
    "mix_b_01": "50%20=a:b",
    "mix_b_02": "é`[1]*{x,y}?",
    "mix_b_03": 'say "hi" #2 ',
    "mix_c_01": "rt_",
}

_NAN_SQL = "'NaN'::DOUBLE"
_RUN_RENAME_CASES = " ".join(
    f"WHEN run_id = '{old}' THEN '{new}'" for old, new in ODD_RUN_NAMES.items()
)
# Introduce data skew: one run ends up with a third of all rows.
_RUN_ID_SQL = f"CASE WHEN run_id LIKE 'mix_a_%' THEN 'pool_deep' {_RUN_RENAME_CASES} ELSE run_id END"


def _sometimes(key: str, modulus: int, replacement: str, column: str) -> str:
    return f"if(hash({key}, '{column}') % {modulus} = 0, {replacement}, {column}) AS {column}"


def _inject_ties(key: str, columns: tuple[str, ...]) -> list[str]:
    return [f"if(hash({key}) % 4 = 0, 0.5, {column}) AS {column}" for column in columns]


_COLUMN_REPLACEMENTS = {
    "proteins": [
        _sometimes("protein_id", 5, "0", "decoy"),
        _sometimes("protein_id", 8, "' a\tb \"c\" '", "protein_accession"),
    ],
    "peptides": [
        _sometimes("peptide_id", 5, "0", "decoy"),
        _sometimes("peptide_id", 10, "'SAMESEQ'", "modified_sequence"),
    ],
    "peptide_protein_mapping": [_sometimes("peptide_id", 4, "0", "protein_id")],
    "precursors": [
        _sometimes("precursor_id", 40, _NAN_SQL, "library_rt"),
        _sometimes("precursor_id", 40, "NULL", "charge"),
        _sometimes("precursor_id", 50, "NULL", "peptide_id"),
        _sometimes("precursor_id", 20, "true", "is_irt"),
        _sometimes("precursor_id", 50, "1 - decoy", "decoy"),
    ],
    "transitions": [
        _sometimes("transition_id", 30, _NAN_SQL, "library_intensity"),
        _sometimes("transition_id", 60, "transition_id + 5000000", "transition_id"),
    ],
    "features": [
        f"{_RUN_ID_SQL} AS run_id",
        _sometimes("feature_id", 8, "1", "precursor_id"),
        _sometimes("feature_id", 30, _NAN_SQL, "area_intensity"),
        "CASE hash(feature_id) % 40 WHEN 1 THEN left_width - 5 WHEN 2 THEN right_width + 400"
        " ELSE if(hash(feature_id) % 4 = 0, left_width + 16, right_width) END AS right_width",
        *_inject_ties("-feature_id", PEAKGROUP_SUBSCORES),
    ],
    "feature_transitions": [
        f"if(hash(feature_id, transition_id) % 90 = 0, 'stray', {_RUN_ID_SQL}) AS run_id",
        _sometimes("feature_id, transition_id", 5, "NULL", "apex_intensity"),
        *_inject_ties("feature_id", FRAGMENT_SUBSCORES),
    ],
    "imported_scores": [
        _sometimes("feature_id, peptide_id, protein_id", 40, _NAN_SQL, "qvalue"),
        _sometimes("feature_id, peptide_id, protein_id", 10, "NULL", "score"),
    ],
    "peaks": [
        f"{_RUN_ID_SQL} AS run_id",
        _sometimes("rt, mz", 50, "NULL", "window_id"),
    ],
    "mzml_spectra": [],
    "sample_sheet": [_sometimes("run_id", 12, _NAN_SQL, "relative_amount")],
    "isolation_windows": [],
    "model_weights": [],
}
# In these tables, the first row in the given sort order is duplicated 10,000 times.
_INFLATED_TABLE_ORDERING = {
    "feature_transitions": "apex_intensity DESC NULLS LAST",
    "peaks": "ms_level DESC, intensity DESC",
}


def write_edge_case_copy(source_dir: str, target_dir: Path) -> None:
    with duckdb.connect() as connection:
        for table_name, replacements in _COLUMN_REPLACEMENTS.items():
            replace_clause = (
                f"REPLACE ({', '.join(replacements)})" if replacements else ""
            )
            query = (
                f"SELECT * {replace_clause} FROM '{source_dir}/{table_name}.parquet'"
            )
            if table_name in _INFLATED_TABLE_ORDERING:
                query += f" UNION ALL SELECT one.* FROM ({query} ORDER BY {_INFLATED_TABLE_ORDERING[table_name]} LIMIT 1) one, range(10000)"
            connection.execute(f"COPY ({query}) TO '{target_dir}/{table_name}.parquet'")
