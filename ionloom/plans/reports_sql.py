"""DuckDB SQL reference queries for the jobs in `reports`."""

from ionloom.plans.alignment_sql import MATCHED_PEAKGROUPS
from ionloom.plans.fragments_sql import SCORED_FRAGMENT_TABLE, scored_fragment_table
from ionloom.plans.library_sql import IDENTIFIED_PAIRS, IMPORTED_SCORES
from ionloom.plans.peakgroups_sql import (
    FEATURE_SCORES,
    PEPTIDE_QVALUES,
    PROTEIN_QVALUES,
)
from ionloom.plans.quantification_sql import (
    CONFIDENT_FRAGMENTS,
    SUM_QUANTITIES,
    quantities,
)
from ionloom.schemas import CLASSIFIER_IDS

_METHODS = ["top1", "top2", "top3", "top5", "mean", "median", "sum"]


def _with_is_identified_sql(scored_fragments_query: str) -> str:
    return f"""
SELECT scored.*, pairs.n_precursors IS NOT NULL AS is_identified
FROM ({scored_fragments_query}) scored LEFT JOIN ({IDENTIFIED_PAIRS}) pairs USING (protein_accession, modified_sequence)"""


_QUANTITIES_PER_METHOD = " UNION ALL ".join(
    f"SELECT '{method}' AS method, * FROM ({quantities('FROM confident', method)})"
    for method in _METHODS
)

METHOD_STATISTICS = f"""
WITH confident AS ({CONFIDENT_FRAGMENTS}), cells AS ({_QUANTITIES_PER_METHOD}), variation AS (
    SELECT method, stddev_samp(intensity) / avg(intensity) AS cv
    FROM cells GROUP BY method, precursor_id HAVING count(intensity) > 1 AND avg(intensity) > 0
)
SELECT method, count(intensity) AS n_values,
    count(DISTINCT precursor_id) FILTER (intensity IS NOT NULL) AS n_precursors,
    median(intensity) AS median_intensity, (SELECT median(cv) FROM variation v WHERE v.method = m.method) AS median_cv
FROM (SELECT unnest({_METHODS}) AS method) m LEFT JOIN cells USING (method)
GROUP BY m.method"""

CLASSIFIER_YIELD = f"""
WITH fragments AS (
    SELECT model_id, run_id, precursor_id, feature_id, transition_id, decoy, apex_intensity,
        bool_or(fragment_qvalue < 1e-2) AS passes,
        bool_or(fragment_qvalue < 1e-2 AND peakgroup_qvalue < 1e-2 AND is_identified) AS is_confident
    FROM ({_with_is_identified_sql(scored_fragment_table(IMPORTED_SCORES, ", ".join(map(repr, CLASSIFIER_IDS))))})
    GROUP BY ALL
)
SELECT model_id, run_id, count(*) FILTER (passes AND decoy = 0) AS n_targets,
    count(*) FILTER (passes AND decoy = 1) AS n_decoys, count(*) FILTER (is_confident) AS n_confident,
    count(DISTINCT precursor_id) FILTER (is_confident) AS n_precursors,
    coalesce(sum(apex_intensity) FILTER (is_confident), 0) AS total_intensity
FROM fragments
GROUP BY ALL"""

WORKFLOW_AGREEMENT = f"""
WITH pairs AS (
    SELECT run_id, s.intensity AS standard, f.intensity AS filtered, standard + filtered IS NOT NULL AS has_both
    FROM (FROM ({MATCHED_PEAKGROUPS}) WHERE decoy = 0 AND intensity > 0) s
    FULL JOIN (FROM ({SUM_QUANTITIES}) WHERE intensity > 0) f USING (run_id, precursor_id)
)
SELECT run_id, count(*) FILTER (has_both) AS n_both, count(standard) - n_both AS n_standard_only,
    count(filtered) - n_both AS n_filtered_only, median(filtered / standard) AS median_ratio,
    CASE WHEN count(DISTINCT standard) FILTER (has_both) > 1 AND count(DISTINCT filtered) FILTER (has_both) > 1
        THEN corr(ln(standard), ln(filtered)) END AS log_correlation
FROM (SELECT DISTINCT run_id FROM features) LEFT JOIN pairs USING (run_id)
GROUP BY run_id"""

CUTOFF_GRID = f"""
WITH grid AS (
    SELECT *, unnest([1, 10, 50]) AS fragment_permille FROM (SELECT unnest([1, 10, 50]) AS peakgroup_permille)
)
SELECT peakgroup_permille, fragment_permille,
    count(DISTINCT (feature_id, transition_id)) FILTER (is_identified) AS n_fragments,
    count(DISTINCT (run_id, precursor_id)) FILTER (is_identified) AS n_cells,
    count(DISTINCT precursor_id) AS n_precursors,
    n_cells / nullif(n_precursors * (SELECT count(DISTINCT run_id) FROM features), 0) AS completeness
FROM grid LEFT JOIN ({_with_is_identified_sql(SCORED_FRAGMENT_TABLE)})
    ON is_identified AND peakgroup_qvalue < peakgroup_permille / 1000 AND fragment_qvalue < fragment_permille / 1000
GROUP BY peakgroup_permille, fragment_permille"""

FUNNEL = f"""
WITH judged AS (
    SELECT *, unnest(['all', 'identified', 'peakgroup', 'fragment']) AS stage, unnest([
        true, is_identified, is_identified AND peakgroup_qvalue < 1e-2,
        is_identified AND peakgroup_qvalue < 1e-2 AND fragment_qvalue < 1e-2
    ]) AS kept
    FROM ({_with_is_identified_sql(SCORED_FRAGMENT_TABLE)})
)
SELECT run_id, stage, count(DISTINCT (feature_id, transition_id)) FILTER (kept) AS n_fragments,
    count(DISTINCT feature_id) FILTER (kept) AS n_features, count(DISTINCT precursor_id) FILTER (kept) AS n_precursors,
    count(DISTINCT peptide_id) FILTER (kept) AS n_peptides, count(DISTINCT protein_id) FILTER (kept) AS n_proteins
FROM judged
GROUP BY ALL"""

RATIO_ACCURACY = f"""
WITH confident AS ({CONFIDENT_FRAGMENTS}), levels AS (
    SELECT method, precursor_id, sample_group, avg(log2(intensity)) AS level, avg(log2(relative_amount)) AS amount
    FROM (
        SELECT method, run_id, precursor_id, intensity FROM ({_QUANTITIES_PER_METHOD})
        UNION ALL SELECT 'aligned', run_id, precursor_id, intensity FROM ({MATCHED_PEAKGROUPS}) WHERE decoy = 0
    )
    JOIN sample_sheet USING (run_id)
    WHERE intensity > 0 AND sample_group IS NOT NULL AND relative_amount > 0 AND NOT isnan(relative_amount)
    GROUP BY ALL HAVING count(*) > 1
), ratios AS (
    SELECT method, a.sample_group AS group_a, b.sample_group AS group_b, b.level - a.level AS ratio,
        ratio - (b.amount - a.amount) AS error
    FROM levels a JOIN levels b USING (method, precursor_id)
    WHERE a.sample_group < b.sample_group
)
SELECT method, group_a, group_b, count(*) AS n_precursors, median(ratio) AS median_log_ratio,
    median(error) AS median_error, median(abs(error)) AS median_abs_error
FROM ratios
GROUP BY ALL"""

CORRECTED_YIELD = f"""
WITH scored AS (
    SELECT 'peakgroup' AS level, run_id, score, decoy FROM ({FEATURE_SCORES})
    UNION ALL SELECT 'fragment', run_id, fragment_score, decoy FROM ({SCORED_FRAGMENT_TABLE})
    UNION ALL SELECT 'peptide', NULL, score, decoy FROM ({PEPTIDE_QVALUES})
    UNION ALL SELECT 'protein', NULL, score, decoy FROM ({PROTEIN_QVALUES})
), counted AS (
    SELECT *, sum(decoy) OVER above AS decoys, greatest(1, sum(1 - decoy) OVER above) AS targets,
        sum(decoy) OVER whole AS d, sum(1 - decoy) OVER whole AS m
    FROM scored WHERE score IS NOT NULL
    WINDOW whole AS (PARTITION BY level, run_id), above AS (PARTITION BY level, run_id ORDER BY score DESC)
), estimated AS (
    SELECT *, count(*) FILTER (decoy = 0 AND (1 + decoys) / (1 + d) > 0.5) OVER whole AS n_weak,
        least(m, 2 * greatest(1, n_weak)) AS n_false
    FROM counted WINDOW whole AS (PARTITION BY level, run_id)
), judged AS (
    SELECT *, decoy = 0 AND bool_or(decoys / targets < 1e-2) OVER below AS plain,
        decoy = 0 AND bool_or(100 * n_false * decoys < d * targets) OVER below AS corrected
    FROM estimated WINDOW below AS (PARTITION BY level, run_id ORDER BY score)
)
SELECT level, run_id, m::BIGINT AS n_targets, d::BIGINT AS n_decoys, if(m * d > 0, n_false / m, NULL) AS pi0,
    count(*) FILTER (plain) AS n_plain, if(m * d > 0, count(*) FILTER (corrected), NULL) AS n_corrected,
    min(score) FILTER (corrected) AS score_cutoff
FROM judged
GROUP BY level, run_id, m, d, n_false"""
