"""DuckDB SQL reference queries for `spectra_workflows`. The `training_data_workflow` query omits the sub-scores."""

from ionloom.plans.common_sql import clean
from ionloom.plans.extraction_sql import (
    LOWESS_CURVES,
    ROBUST_CALIBRATION,
    calibration,
    chromatograms_sql,
    fragment_matches_sql,
    peakgroups,
)

TRAINING_MEASUREMENTS = f"""
WITH traces AS ({chromatograms_sql(calibration(25, 0.95), 25)})
SELECT g.run_id AS file_id, g.precursor_id, peak_rank, t.transition_id, coalesce(sum(intensity), 0) AS area_intensity,
    coalesce(max(intensity), 0) AS apex_intensity, rt_apex, rt_start, rt_end, charge, precursor_mz AS mz, p.decoy
FROM ({peakgroups("FROM traces")}) g
JOIN precursors p ON p.precursor_id = g.precursor_id
JOIN transitions t ON t.precursor_id = g.precursor_id
LEFT JOIN traces c ON c.run_id = g.run_id AND c.transition_id = t.transition_id
    AND cycle_no BETWEEN first_cycle AND last_cycle
GROUP BY ALL"""

LOWESS_PEAKGROUPS = f"""
WITH segments AS (
    SELECT run_id, grid_rt AS x0, run_rt AS y0, lead(grid_rt) OVER curve AS x1, lead(run_rt) OVER curve AS y1,
        lag(grid_rt) OVER curve IS NULL AS is_first, lead(grid_rt, 2) OVER curve IS NULL AS is_last
    FROM ({LOWESS_CURVES}) WHERE run_rt IS NOT NULL
    WINDOW curve AS (PARTITION BY run_id ORDER BY grid_rt) QUALIFY x1 IS NOT NULL
), expected AS (
    SELECT lines.run_id, precursor_id,
        coalesce(y0 + (y1 - y0) * (x - x0) / (x1 - x0), intercept + slope * x) AS expected_rt
    FROM (
        SELECT *, unnest((SELECT list(precursor_id) FROM precursors)) AS precursor_id FROM ({ROBUST_CALIBRATION})
    ) lines
    JOIN (SELECT precursor_id, {clean("library_rt")} AS x FROM precursors) USING (precursor_id)
    LEFT JOIN segments ON segments.run_id = lines.run_id AND (is_first OR x >= x0) AND (is_last OR x < x1)
    WHERE accepted
), traces AS (
    SELECT run_id, precursor_id, transition_id, cycle_no, min(rt) AS rt, sum(intensity) AS intensity
    FROM ({fragment_matches_sql(15)}) JOIN expected USING (run_id, precursor_id)
    WHERE abs(rt - expected_rt) <= 300
    GROUP BY run_id, precursor_id, transition_id, cycle_no
), picked AS (
    SELECT *, (run_id, precursor_id, peak_rank)::VARCHAR AS id FROM ({peakgroups("FROM traces")})
), standardized AS (
    SELECT id, transition_id, cycle_no, n, coalesce(intensity, 0) AS height, max(height) OVER trace > 0 AS is_seen,
        if(min(height) OVER trace < max(height) OVER trace,
            (height - avg(height) OVER trace) / stddev_pop(height) OVER trace, NULL) AS z
    FROM (
        SELECT *, last_cycle - first_cycle + 1 AS n, unnest(range(first_cycle, last_cycle + 1)) AS cycle_no FROM picked
    )
    JOIN transitions USING (precursor_id)
    LEFT JOIN traces USING (run_id, precursor_id, transition_id, cycle_no)
    WINDOW trace AS (PARTITION BY id, transition_id)
), lags AS (
    SELECT id, x.transition_id AS one, y.transition_id AS other, y.cycle_no - x.cycle_no AS lag,
        sum(x.z * y.z) / max(x.n) AS correlation
    FROM standardized x JOIN standardized y USING (id)
    WHERE x.transition_id < y.transition_id AND x.z IS NOT NULL AND y.z IS NOT NULL
    GROUP BY ALL
), shapes AS (
    SELECT id, avg(shape) AS shape
    FROM (SELECT id, max(correlation) AS shape FROM lags GROUP BY id, one, other) GROUP BY id
)
SELECT run_id, precursor_id, peak_rank, decoy, expected_rt, rt_apex, rt_start, rt_end, area_intensity, apex_intensity,
    n_transitions, coalesce(shape, 0) * seen AS peak_quality
FROM picked
JOIN expected USING (run_id, precursor_id)
JOIN (SELECT id, avg(is_seen::INT) AS seen FROM standardized GROUP BY id) USING (id)
LEFT JOIN shapes USING (id)"""
