"""DuckDB SQL reference queries for the jobs in `proteins`."""

from ionloom.plans.quantification_sql import TOP_THREE_MATRIX

PROTEIN_QUANTITIES = f"""
WITH cells AS (
    SELECT precursor, run_id, string_agg(DISTINCT protein, ';' ORDER BY protein) AS protein_group,
        max(intensity) AS value
    FROM ({TOP_THREE_MATRIX}) WHERE intensity > 0 GROUP BY ALL
), ratios AS (
    SELECT *, median(value) OVER (PARTITION BY precursor) AS typical, value / typical AS ratio FROM cells
), factors AS (
    SELECT run_id, median(ratio) AS run_factor FROM ratios GROUP BY ALL
), levels AS (
    SELECT protein_group, sum(typical) AS level
    FROM (SELECT DISTINCT protein_group, precursor, typical FROM ratios) GROUP BY ALL
)
SELECT protein_group, run_id, count(*) AS n_precursors, run_factor, median(ratio) / run_factor * level AS intensity
FROM ratios JOIN factors USING (run_id) JOIN levels USING (protein_group)
GROUP BY protein_group, run_id, run_factor, level"""
