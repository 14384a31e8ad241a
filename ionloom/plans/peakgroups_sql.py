"""DuckDB SQL reference queries for the jobs in `peakgroups`."""

from ionloom.plans.common_sql import clean, linear_score, models, qvalues
from ionloom.plans.library_sql import IMPORTED_SCORES, global_table
from ionloom.schemas import PEAKGROUP_SUBSCORES

POOLED_RUNS = """
SELECT run_id, count(*) AS n_features, count(*) FILTER (decoy = 0) AS n_targets,
    count(*) FILTER (decoy = 1) AS n_decoys, count(*) FILTER (decoy IS NULL) AS n_unknown,
    count(DISTINCT precursor_id) FILTER (decoy IS NOT NULL) AS n_precursors,
    count(DISTINCT precursor_id) FILTER (decoy IS NULL) AS n_unknown_precursors
FROM features LEFT JOIN precursors USING (precursor_id)
GROUP BY run_id"""

FEATURE_SCORES = f"""
SELECT run_id, feature_id, precursor_id, decoy, {linear_score(PEAKGROUP_SUBSCORES)} AS score
FROM features JOIN precursors USING (precursor_id) JOIN {models(PEAKGROUP_SUBSCORES)} ON model_id = 'peakgroup'
WHERE score IS NOT NULL"""

SCORED_PEAKGROUPS = qvalues(FEATURE_SCORES, "run_id")

BEST_PEAKGROUPS = qvalues(
    f"""
SELECT run_id, precursor_id, first(feature_id ORDER BY score DESC, feature_id) AS feature_id, decoy,
    max(score) AS score, count(*) AS n_candidates, list(score ORDER BY score DESC)[2] AS runner_up_score
FROM ({FEATURE_SCORES})
GROUP BY run_id, precursor_id, decoy""",
    "run_id",
    name="precursor_qvalue",
)

PEAKGROUP_PVALUES = f"""
WITH counted AS (
    SELECT *, sum(decoy) OVER (PARTITION BY run_id ORDER BY score DESC) AS decoys_above,
        sum(decoy) OVER (PARTITION BY run_id) AS d, sum(1 - decoy) OVER (PARTITION BY run_id) AS m
    FROM ({FEATURE_SCORES})
), tested AS (
    SELECT *, CASE WHEN d > 0 THEN (1 + decoys_above) / (1 + d) END AS pvalue FROM counted WHERE decoy = 0
), estimated AS (
    SELECT *, count(*) OVER (PARTITION BY run_id ORDER BY pvalue) AS n_at_most,
        least(1e0, greatest(1, count(*) FILTER (pvalue > 0.5) OVER (PARTITION BY run_id)) / (5e-1 * m)) AS share
    FROM tested
)
SELECT run_id, feature_id, score, pvalue, CASE WHEN d > 0 THEN share END AS pi0,
    CASE WHEN d > 0
        THEN min(least(1e0, share * m * pvalue / n_at_most)) OVER (PARTITION BY run_id ORDER BY pvalue DESC)
    END AS qvalue
FROM estimated"""


def peptide_qvalues_sql(feature_scores_query: str) -> str:
    best_scores_query = f"""
SELECT peptide_id, peptides.decoy, count(DISTINCT run_id) AS n_runs, max(score) AS score
FROM ({feature_scores_query}) JOIN precursors USING (precursor_id) JOIN peptides USING (peptide_id)
GROUP BY ALL"""
    return qvalues(best_scores_query, "")


PEPTIDE_QVALUES = peptide_qvalues_sql(FEATURE_SCORES)

PROTEIN_QVALUES = qvalues(
    f"""
SELECT protein_id, proteins.decoy, count(DISTINCT peptide_id) AS n_peptides, max(score) AS score
FROM ({PEPTIDE_QVALUES}) JOIN peptide_protein_mapping USING (peptide_id) JOIN proteins USING (protein_id)
GROUP BY ALL""",
    "",
)

PROPAGATED_QVALUES = f"""
WITH scores AS ({IMPORTED_SCORES})
SELECT run_id, f.feature_id, f.precursor_id, p.peptide_id, m.protein_id,
    es.qvalue AS peptide_qvalue, rs.qvalue AS protein_qvalue
FROM features f
LEFT JOIN precursors p ON p.precursor_id = f.precursor_id
LEFT JOIN (SELECT DISTINCT * FROM peptide_protein_mapping) m ON m.peptide_id = p.peptide_id
LEFT JOIN scores es ON es.score_level = 'peptide' AND es.peptide_id = p.peptide_id
LEFT JOIN scores rs ON rs.score_level = 'protein' AND rs.protein_id = m.protein_id"""


def passing_peakgroups_sql(scores_query: str) -> str:
    return f"""
WITH accepted AS (
    SELECT precursor_id, modified_sequence,
        string_agg(DISTINCT protein_accession, ';' ORDER BY protein_accession) AS proteins
    FROM ({global_table(scores_query)})
    WHERE peptide_qvalue < 1e-2 AND protein_qvalue < 1e-2
    GROUP BY ALL
)
SELECT run_id, feature_id, precursor_id, modified_sequence, charge, accepted.proteins, decoy, exp_rt AS rt,
    {clean("area_intensity")} AS intensity, score, qvalue
FROM features JOIN ({scores_query}) USING (feature_id) JOIN accepted USING (precursor_id) JOIN precursors USING (precursor_id)
WHERE score_level = 'peakgroup' AND qvalue < 1e-2"""


PASSING_PEAKGROUPS = passing_peakgroups_sql(IMPORTED_SCORES)
