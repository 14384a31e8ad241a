"""DuckDB SQL reference queries for the jobs in `subscores`."""

from ionloom.plans.extraction_sql import WINDOWED_ASSAYS, fragment_matches_sql

_SIGNAL_CTES = f"""
matches AS (
    SELECT feature_id, transition_id, cycle_no, mz, intensity, rt BETWEEN left_width AND right_width AS inside,
        abs(rt - exp_rt) <= 300 AS nearby
    FROM features JOIN ({fragment_matches_sql(15)}) USING (run_id, precursor_id)
), points AS (
    SELECT feature_id, transition_id, cycle_no, sum(intensity) AS height FROM matches WHERE inside GROUP BY ALL
), fragments AS (
    SELECT run_id, feature_id, transition_id, window_id, product_mz, library_intensity, observed_mz,
        coalesce(area, 0) AS area, coalesce(apex, 0) AS apex, coalesce(total, 0) AS total
    FROM features
    JOIN ({WINDOWED_ASSAYS}) USING (precursor_id)
    LEFT JOIN (
        SELECT feature_id, transition_id, sum(height) AS area, max(height) AS apex FROM points GROUP BY ALL
    ) USING (feature_id, transition_id)
    LEFT JOIN (
        SELECT feature_id, transition_id, sum(intensity) FILTER (nearby) AS total,
            sum(intensity * mz) FILTER (inside) / sum(intensity) FILTER (inside) AS observed_mz
        FROM matches GROUP BY ALL
    ) USING (feature_id, transition_id)
), laid_out AS (
    SELECT feature_id, transition_id, n, cycle_no, coalesce(height, 0) AS height
    FROM (
        SELECT feature_id, max(cycle_no) - min(cycle_no) + 1 AS n,
            unnest(range(min(cycle_no), max(cycle_no) + 1)) AS cycle_no
        FROM points GROUP BY feature_id
    )
    JOIN fragments USING (feature_id)
    LEFT JOIN points USING (feature_id, transition_id, cycle_no)
)"""

INTENSITY_SCORES = f"""
WITH {_SIGNAL_CTES}
SELECT run_id, feature_id, transition_id, area AS area_intensity, apex AS apex_intensity,
    total AS total_area_intensity, area / nullif(total, 0) AS var_intensity_score,
    (area / nullif(sum(area) OVER feature, 0))
        / nullif(library_intensity / nullif(sum(library_intensity) OVER feature, 0), 0) AS var_intensity_ratio_score,
    coalesce(ln(nullif(area, 0)), 0) AS var_log_intensity
FROM fragments
WINDOW feature AS (PARTITION BY feature_id)"""

CROSS_CORRELATION_SCORES = f"""
WITH {_SIGNAL_CTES}, standardized AS (
    SELECT *, (height - avg(height) OVER trace) / stddev_pop(height) OVER trace AS z
    FROM laid_out
    WINDOW trace AS (PARTITION BY feature_id, transition_id)
    QUALIFY min(height) OVER trace < max(height) OVER trace
), lags AS (
    SELECT feature_id, x.transition_id, y.transition_id AS other, y.cycle_no - x.cycle_no AS lag,
        sum(x.z * y.z) / max(x.n) AS correlation
    FROM standardized x JOIN standardized y USING (feature_id)
    WHERE x.transition_id <> y.transition_id
    GROUP BY ALL
), pairs AS (
    SELECT feature_id, transition_id, other, max(correlation) AS shape, min(abs(lag)) AS shift
    FROM (FROM lags QUALIFY correlation >= max(correlation) OVER (PARTITION BY feature_id, transition_id, other) - 1e-9)
    GROUP BY ALL
)
SELECT run_id, feature_id, transition_id, avg(shape) AS var_xcorr_shape, avg(shift) AS var_xcorr_coelution
FROM fragments LEFT JOIN pairs USING (feature_id, transition_id)
GROUP BY ALL"""

SIGNAL_SCORES = f"""
WITH {_SIGNAL_CTES}, backgrounds AS (
    SELECT run_id, window_id, median(intensity) AS noise FROM peaks WHERE ms_level = 2 AND intensity > 0 GROUP BY ALL
)
SELECT run_id, feature_id, transition_id, abs(observed_mz - product_mz) / product_mz * 1e6 AS var_massdev_score,
    noise, greatest(0, ln(nullif(apex, 0) / noise)) AS var_log_sn_score
FROM fragments LEFT JOIN backgrounds USING (run_id, window_id)"""

MUTUAL_INFORMATION_SCORES = f"""
WITH {_SIGNAL_CTES}, symbols AS (
    SELECT *, count(*) OVER (PARTITION BY feature_id, transition_id, height) AS uses FROM laid_out
), cells AS (
    SELECT feature_id, x.transition_id, y.transition_id AS other,
        count(*) / x.n * log2(count(*) * x.n / (x.uses * y.uses)) AS bits
    FROM symbols x JOIN symbols y USING (feature_id, cycle_no)
    WHERE x.transition_id <> y.transition_id
    GROUP BY feature_id, x.transition_id, y.transition_id, x.height, y.height, x.n, x.uses, y.uses
), pairs AS (
    SELECT feature_id, transition_id, other, if(sum(bits) < 1e-9, 0, sum(bits)) AS information FROM cells GROUP BY ALL
)
SELECT run_id, feature_id, transition_id, avg(information) AS var_mi_score,
    var_mi_score / nullif(avg(var_mi_score) OVER (PARTITION BY feature_id), 0) AS var_mi_ratio_score
FROM fragments LEFT JOIN pairs USING (feature_id, transition_id)
GROUP BY run_id, feature_id, transition_id"""

FEATURE_SUBSCORES = f"""
WITH {_SIGNAL_CTES}, intact AS (
    SELECT feature_id, sum(intensity) AS ms1_area
    FROM features
    JOIN (SELECT *, floor(precursor_mz) + unnest([-1, 0, 1]) AS whole_mz FROM precursors) USING (precursor_id)
    JOIN peaks ON peaks.run_id = features.run_id AND floor(mz) = whole_mz
    WHERE ms_level = 1 AND intensity > 0 AND abs(mz - precursor_mz) <= precursor_mz * 10e-6
        AND rt BETWEEN left_width AND right_width
    GROUP BY feature_id
)
SELECT run_id, feature_id, count(*) FILTER (area > 0) AS n_detected, sum(area) AS ms2_area,
    coalesce(max(ms1_area), 0) AS ms1_area,
    sum(area * library_intensity) / nullif(sqrt(
        sum(area * area) FILTER (library_intensity IS NOT NULL) * sum(library_intensity * library_intensity)
    ), 0) AS library_cosine,
    avg(var_xcorr_shape) AS xcorr_shape, avg(var_xcorr_coelution) AS xcorr_coelution,
    avg(var_massdev_score) AS massdev, avg(var_log_sn_score) AS log_sn
FROM fragments
JOIN ({CROSS_CORRELATION_SCORES}) USING (run_id, feature_id, transition_id)
JOIN ({SIGNAL_SCORES}) USING (run_id, feature_id, transition_id)
LEFT JOIN intact USING (feature_id)
GROUP BY run_id, feature_id"""
