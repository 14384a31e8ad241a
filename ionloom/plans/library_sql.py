"""DuckDB SQL reference queries for the jobs in `library`."""

from ionloom.plans.common_sql import clean

ASSAYS = f"""
WITH accessions AS (
    SELECT peptide_id, string_agg(protein_accession, ';' ORDER BY protein_accession) AS proteins, count(*) AS n
    FROM (SELECT DISTINCT peptide_id, protein_accession FROM peptide_protein_mapping JOIN proteins USING (protein_id))
    GROUP BY peptide_id
)
SELECT transition_id, precursor_id, peptide_id, modified_sequence, charge, precursor_mz, product_mz,
    {clean("library_rt")} AS library_rt, {clean("library_intensity")} AS library_intensity, annotation,
    precursors.decoy, is_irt, accessions.proteins, coalesce(n, 0) AS n_proteins
FROM transitions JOIN precursors USING (precursor_id) JOIN peptides USING (peptide_id)
LEFT JOIN accessions USING (peptide_id)"""

PRECURSOR_WINDOWS = """
SELECT precursor_id, precursor_mz, window_id, mz_start, mz_end, mz_end - precursor_mz < 1 AS near_upper_edge
FROM precursors LEFT JOIN isolation_windows ON mz_start <= precursor_mz AND precursor_mz < mz_end"""

IMPORTED_SCORES = f"""
SELECT DISTINCT score_level, feature_id, peptide_id, protein_id, {clean("score")} AS score, peak_rank,
    {clean("qvalue")} AS qvalue
FROM imported_scores"""


def global_table(scores_query: str) -> str:
    return f"""
WITH scores AS ({scores_query})
SELECT r.protein_id, protein_accession, rs.qvalue AS protein_qvalue, e.peptide_id, modified_sequence,
    es.qvalue AS peptide_qvalue, e.decoy, precursor_id
FROM precursors p
JOIN peptides e ON e.peptide_id = p.peptide_id
JOIN (SELECT DISTINCT * FROM peptide_protein_mapping) m ON m.peptide_id = e.peptide_id
JOIN proteins r ON r.protein_id = m.protein_id
JOIN scores es ON es.score_level = 'peptide' AND es.peptide_id = e.peptide_id
JOIN scores rs ON rs.score_level = 'protein' AND rs.protein_id = r.protein_id"""


def identified_pairs_sql(scores_query: str) -> str:
    return f"""
SELECT protein_accession, modified_sequence, count(DISTINCT precursor_id) AS n_precursors
FROM ({global_table(scores_query)})
WHERE decoy = 0 AND protein_qvalue < 1e-2 AND peptide_qvalue < 1e-2
GROUP BY ALL"""


GLOBAL_TABLE = global_table(IMPORTED_SCORES)
IDENTIFIED_PAIRS = identified_pairs_sql(IMPORTED_SCORES)
