"""DuckDB SQL equivalents of the job outputs in `workflows`."""

from ionloom.plans.alignment_sql import matched_peakgroups_sql
from ionloom.plans.fragments_sql import fragment_table
from ionloom.plans.library_sql import identified_pairs_sql
from ionloom.plans.peakgroups_sql import (
    PEPTIDE_QVALUES,
    PROTEIN_QVALUES,
    SCORED_PEAKGROUPS,
    passing_peakgroups_sql,
)
from ionloom.plans.quantification_sql import (
    catalog_sql,
    confident_fragments_sql,
    matrix_cells_sql,
    quantities,
)

COMPUTED_SCORES = f"""
SELECT 'peakgroup' AS score_level, feature_id, score, 1::BIGINT AS peak_rank, qvalue FROM ({SCORED_PEAKGROUPS})
UNION ALL BY NAME SELECT 'peptide' AS score_level, peptide_id, score, qvalue FROM ({PEPTIDE_QVALUES})
UNION ALL BY NAME SELECT 'protein' AS score_level, protein_id, score, qvalue FROM ({PROTEIN_QVALUES})"""

_SCORES = "FROM computed"
_CATALOG = catalog_sql(fragment_table(_SCORES), identified_pairs_sql(_SCORES))

FILTERED_MATRIX = f"""
WITH computed AS ({COMPUTED_SCORES})
FROM ({matrix_cells_sql(quantities(confident_fragments_sql(_SCORES), "sum"), _CATALOG)})"""

ALIGNED_PEAKGROUPS = f"""
WITH computed AS ({COMPUTED_SCORES})
SELECT * EXCLUDE (is_seed) FROM ({matched_peakgroups_sql(passing_peakgroups_sql(_SCORES))})"""

_CELL_KEY = "protein, peptide, precursor, charge, run_id"
_EARLIER_RUNS = """
FROM (SELECT DISTINCT run_id FROM main.features) QUALIFY row_number() OVER (ORDER BY run_id) <= count(*) OVER () // 2"""

# Cell-level diff between the matrix for the first half of the runs (ordered by `run_id`) and the matrix for all runs.
MATRIX_CHANGES = f"""
SELECT protein, peptide, precursor, charge, max(rt) AS rt, run_id, max(before) AS old_intensity, max(now) AS intensity,
    CASE WHEN old_intensity IS NULL THEN if(intensity IS NULL, 'empty', 'gained')
        ELSE if(intensity IS NULL, 'lost', 'kept') END AS status
FROM (
    SELECT {_CELL_KEY}, rt, intensity AS now FROM ({FILTERED_MATRIX})
    UNION ALL BY NAME
    SELECT {_CELL_KEY}, intensity AS before
    FROM (WITH features AS (FROM main.features WHERE run_id IN ({_EARLIER_RUNS})) FROM ({FILTERED_MATRIX}))
)
GROUP BY {_CELL_KEY}"""
