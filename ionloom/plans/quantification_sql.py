"""DuckDB SQL reference queries for the jobs in `quantification`."""

from ionloom.plans.fragments_sql import FRAGMENT_TABLE, scored_fragment_table
from ionloom.plans.library_sql import (
    IDENTIFIED_PAIRS,
    IMPORTED_SCORES,
    identified_pairs_sql,
)

_ORDER_BY_CONFIDENCE = (
    "ORDER BY fragment_qvalue, fragment_score DESC, rt_apex, feature_id, transition_id"
)
_CONFIDENCE_RANK = (
    f"row_number() OVER (PARTITION BY run_id, precursor_id {_ORDER_BY_CONFIDENCE})"
)


def confident_fragments_sql(scores_query: str) -> str:
    return f"""
SELECT DISTINCT run_id, precursor_id, feature_id, transition_id, apex_intensity, rt_apex, peakgroup_qvalue,
    fragment_score, fragment_qvalue
FROM ({scored_fragment_table(scores_query)}) JOIN ({identified_pairs_sql(scores_query)}) USING (protein_accession, modified_sequence)
WHERE peakgroup_qvalue < 1e-2 AND fragment_qvalue < 1e-2"""


def quantities(fragments_query: str, method: str) -> str:
    intensity_expr = "coalesce(sum(apex_intensity), 0)"
    rt_expr = "median(rt_apex)"
    if method == "top1":
        intensity_expr = f"first(apex_intensity {_ORDER_BY_CONFIDENCE}) FILTER (apex_intensity IS NOT NULL)"
        rt_expr = f"first(rt_apex {_ORDER_BY_CONFIDENCE})"
    elif method.startswith("top"):
        fragments_query = f"FROM ({fragments_query}) QUALIFY {_CONFIDENCE_RANK} <= {method.removeprefix('top')}"
    elif method != "sum":
        intensity_expr = f"{method}(apex_intensity)"
    return f"""
SELECT run_id, precursor_id, {intensity_expr} AS intensity, {rt_expr} AS rt, count(*) AS n_fragments
FROM ({fragments_query})
GROUP BY run_id, precursor_id"""


def catalog_sql(fragments_query: str, identified_pairs_query: str) -> str:
    return f"""
SELECT precursor_id, protein_accession, modified_sequence, precursor_charge, count(DISTINCT run_id) AS n_runs
FROM ({fragments_query}) JOIN ({identified_pairs_query}) USING (protein_accession, modified_sequence)
GROUP BY ALL"""


def matrix_cells_sql(quantities_query: str, labels_query: str) -> str:
    return f"""
WITH cells AS ({quantities_query}), lines AS (
    SELECT precursor_id, median(rt) AS rt, unnest((SELECT list(DISTINCT run_id) FROM features)) AS run_id
    FROM cells GROUP BY precursor_id HAVING count(intensity) > 0
)
SELECT protein_accession AS protein, modified_sequence AS peptide, precursor_id AS precursor,
    precursor_charge AS charge, lines.rt, run_id, intensity
FROM lines JOIN ({labels_query}) USING (precursor_id) LEFT JOIN cells USING (run_id, precursor_id)"""


CONFIDENT_FRAGMENTS = confident_fragments_sql(IMPORTED_SCORES)
SUM_QUANTITIES = quantities(CONFIDENT_FRAGMENTS, "sum")
MEAN_QUANTITIES = quantities(CONFIDENT_FRAGMENTS, "mean")
MEDIAN_QUANTITIES = quantities(CONFIDENT_FRAGMENTS, "median")
TOP_ONE_QUANTITIES = quantities(CONFIDENT_FRAGMENTS, "top1")
TOP_THREE_QUANTITIES = quantities(CONFIDENT_FRAGMENTS, "top3")
EXPERIMENT_CATALOG = catalog_sql(FRAGMENT_TABLE, IDENTIFIED_PAIRS)
TOP_THREE_MATRIX = matrix_cells_sql(TOP_THREE_QUANTITIES, EXPERIMENT_CATALOG)

TOP_FRAGMENTS = f"""
SELECT run_id, c.precursor_id, place, feature_id, transition_id, annotation, apex_intensity, fragment_qvalue
FROM (SELECT *, ({_CONFIDENCE_RANK})::INT AS place FROM ({CONFIDENT_FRAGMENTS})) c JOIN transitions USING (transition_id)
WHERE place <= 3"""

COMPLETE_PRECURSORS = f"""
SELECT seen.*, intensity, rt, coalesce(n_fragments, 0) AS n_fragments
FROM (
    SELECT DISTINCT run_id, precursor_id, protein_accession, modified_sequence, precursor_charge
    FROM ({FRAGMENT_TABLE}) JOIN ({IDENTIFIED_PAIRS}) USING (protein_accession, modified_sequence)
) seen
LEFT JOIN ({SUM_QUANTITIES}) USING (run_id, precursor_id)"""
