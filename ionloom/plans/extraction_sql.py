"""DuckDB SQL reference queries for the jobs in `extraction`."""

from ionloom.plans.common_sql import clean
from ionloom.plans.library_sql import PRECURSOR_WINDOWS

WINDOWED_ASSAYS = f"""
SELECT precursor_id, transition_id, window_id, product_mz, decoy, is_irt,
    {clean("library_rt")} AS library_rt, {clean("library_intensity")} AS library_intensity
FROM transitions JOIN precursors USING (precursor_id) JOIN ({PRECURSOR_WINDOWS}) USING (precursor_id)
WHERE window_id IS NOT NULL"""

_CAN_FIT = "count(DISTINCT library_rt) > 1 AND count(DISTINCT observed_rt) > 1"
_LINEAR_FIT = f"""
    if({_CAN_FIT}, regr_slope(observed_rt, library_rt), NULL) AS slope,
    if({_CAN_FIT}, regr_intercept(observed_rt, library_rt), NULL) AS intercept,
    if({_CAN_FIT}, pow(corr(observed_rt, library_rt), 2), NULL) AS r_squared"""
_TRACE_POINT_AGGREGATES = "min(rt) AS rt, sum(intensity) AS intensity, sum(intensity * mz) / sum(intensity) AS observed_mz"


def fragment_matches_sql(ppm: int) -> str:
    """Return SQL that joins transitions to MS2 peaks in their isolation window within `ppm`, at any retention time."""
    return f"""
SELECT assays.* EXCLUDE (whole_mz), run_id, cycle_no, rt, mz, intensity
FROM (SELECT *, floor(product_mz) + unnest([-1, 0, 1]) AS whole_mz FROM ({WINDOWED_ASSAYS})) assays
JOIN peaks ON peaks.window_id = assays.window_id AND floor(mz) = whole_mz
WHERE ms_level = 2 AND intensity > 0 AND abs(mz - product_mz) <= product_mz * {ppm}e-6"""


def anchors_sql(ppm: int) -> str:
    return f"""
SELECT run_id, precursor_id, library_rt, min(rt) AS observed_rt, cycle_no,
    count(DISTINCT transition_id) AS n_transitions, sum(intensity) AS intensity
FROM ({fragment_matches_sql(ppm)})
WHERE is_irt AND decoy = 0 AND library_rt IS NOT NULL
GROUP BY run_id, precursor_id, library_rt, cycle_no
QUALIFY row_number() OVER (
    PARTITION BY run_id, precursor_id ORDER BY n_transitions DESC, sum(intensity) DESC, cycle_no
) = 1"""


def calibration(ppm: int, min_r_squared: float) -> str:
    return f"""
SELECT run_id, count(precursor_id) AS n_anchors, {_LINEAR_FIT}, coalesce(r_squared >= {min_r_squared}, false) AS accepted
FROM (SELECT DISTINCT run_id FROM peaks) LEFT JOIN ({anchors_sql(ppm)}) USING (run_id)
GROUP BY run_id"""


def chromatograms_sql(calibration_query: str, ppm: int) -> str:
    return f"""
SELECT run_id, precursor_id, transition_id, cycle_no, {_TRACE_POINT_AGGREGATES}
FROM ({fragment_matches_sql(ppm)}) JOIN ({calibration_query}) USING (run_id)
WHERE accepted AND abs(rt - (intercept + slope * library_rt)) <= 300
GROUP BY run_id, precursor_id, transition_id, cycle_no"""


def peakgroups(chromatograms_query: str) -> str:
    """Return SQL for the five most intense peak groups per run and precursor, with cycle ranges. Gaps are zero-filled."""
    return f"""
WITH seen AS (
    SELECT run_id, precursor_id, cycle_no, sum(intensity) AS signal, min(rt) AS rt_first, max(rt) AS rt_last,
        count(*) AS n
    FROM ({chromatograms_query}) GROUP BY ALL
), cycles AS (
    SELECT run_id, precursor_id, unnest(range(min(cycle_no) - 3, max(cycle_no) + 2)) AS cycle_no
    FROM seen GROUP BY run_id, precursor_id
), smoothed AS (
    SELECT *, sum(coalesce(signal, 0)) OVER (
        PARTITION BY run_id, precursor_id ORDER BY cycle_no ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING
    ) AS smooth
    FROM cycles LEFT JOIN seen USING (run_id, precursor_id, cycle_no)
), rising AS (
    SELECT *, smooth > lag(smooth, 1, 0) OVER (PARTITION BY run_id, precursor_id ORDER BY cycle_no) AS rises
    FROM smoothed
), starting AS (
    SELECT *, rises AND NOT lag(rises, 1, false) OVER (PARTITION BY run_id, precursor_id ORDER BY cycle_no) AS starts
    FROM rising
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY run_id, precursor_id ORDER BY cycle_no) AS group_no FROM starting
)
SELECT run_id, precursor_id,
    (row_number() OVER (PARTITION BY run_id, precursor_id ORDER BY sum(signal) DESC, group_no))::INT AS peak_rank,
    decoy, first(rt_first ORDER BY signal DESC, cycle_no) AS rt_apex, min(rt_first) AS rt_start,
    max(rt_last) AS rt_end, sum(signal) AS area_intensity, max(signal) AS apex_intensity,
    first(n ORDER BY signal DESC, cycle_no) AS n_transitions, min(cycle_no) AS first_cycle, max(cycle_no) AS last_cycle
FROM numbered JOIN precursors USING (precursor_id)
WHERE signal > 0
GROUP BY run_id, precursor_id, decoy, group_no
QUALIFY peak_rank <= 5"""


ANCHORS = anchors_sql(50)
CALIBRATION = calibration(50, 0.7)
CHROMATOGRAMS = chromatograms_sql(CALIBRATION, 15)
PEAKGROUPS = (
    f"SELECT * EXCLUDE (first_cycle, last_cycle) FROM ({peakgroups(CHROMATOGRAMS)})"
)

MS1_CHROMATOGRAMS = f"""
SELECT run_id, precursor_id, cycle_no, {_TRACE_POINT_AGGREGATES}
FROM (SELECT *, floor(precursor_mz) + unnest([-1, 0, 1]) AS whole_mz FROM precursors)
JOIN peaks ON floor(mz) = whole_mz
JOIN ({CALIBRATION}) USING (run_id)
WHERE accepted AND ms_level = 1 AND intensity > 0 AND abs(mz - precursor_mz) <= precursor_mz * 10e-6
    AND abs(rt - (intercept + slope * {clean("library_rt")})) <= 300
GROUP BY run_id, precursor_id, cycle_no"""

INLIER_ANCHORS = f"""
WITH RECURSIVE steps AS (
    SELECT run_id, precursor_id, library_rt, observed_rt, count(*) OVER (PARTITION BY run_id) AS n_anchors,
        0::BIGINT AS n_removed
    FROM ({ANCHORS})
    UNION ALL
    SELECT run_id, precursor_id, library_rt, observed_rt, n_anchors, n_removed + 1
    FROM (
        SELECT *, max(residual) OVER (PARTITION BY run_id) AS largest
        FROM (
            SELECT steps.*, abs(observed_rt - intercept - slope * library_rt) AS residual
            FROM steps JOIN (SELECT run_id, {_LINEAR_FIT} FROM steps GROUP BY run_id) USING (run_id)
            WHERE r_squared < 0.95 AND n_anchors - n_removed - 1 >= greatest(3, 0.6 * n_anchors)
        )
    )
    QUALIFY precursor_id <> min(precursor_id) FILTER (residual >= largest - 1e-6) OVER (PARTITION BY run_id)
)
FROM steps QUALIFY n_removed = max(n_removed) OVER (PARTITION BY run_id)"""

ROBUST_CALIBRATION = f"""
SELECT run_id, coalesce(max(n_anchors), 0) AS n_anchors, coalesce(max(n_removed), 0) AS n_removed, {_LINEAR_FIT},
    coalesce(r_squared >= 0.95, false) AS accepted
FROM (SELECT DISTINCT run_id FROM peaks) LEFT JOIN ({INLIER_ANCHORS}) USING (run_id)
GROUP BY run_id"""

LOWESS_CURVES = f"""
WITH kept AS ({INLIER_ANCHORS}), grid AS (
    SELECT run_id, least(count(*), greatest(4, ceil(2 * count(*) / 3)))::BIGINT AS k,
        5 * unnest(range(ceil(min(library_rt) / 5)::INT, floor(max(library_rt) / 5)::INT + 1))::INT AS grid_rt
    FROM kept GROUP BY run_id
    HAVING {_CAN_FIT} AND pow(corr(observed_rt, library_rt), 2) >= 0.95
), reaches AS (
    SELECT run_id, grid_rt, list_sort(list(abs(library_rt - grid_rt)))[k] AS h
    FROM grid JOIN kept USING (run_id) GROUP BY run_id, grid_rt, k
), weighted AS (
    SELECT run_id, grid_rt, library_rt - grid_rt AS x, observed_rt AS y,
        if(abs(x) < h, pow(1 - pow(abs(x) / h, 3), 3), 0) AS w
    FROM reaches JOIN kept USING (run_id)
), centred AS (
    SELECT *, sum(w * x) OVER point / sum(w) OVER point AS x0, sum(w * y) OVER point / sum(w) OVER point AS y0
    FROM weighted WINDOW point AS (PARTITION BY run_id, grid_rt)
)
SELECT run_id, grid_rt, CASE WHEN count(DISTINCT x) FILTER (w > 0) > 1
    THEN max(y0) - max(x0) * sum(w * (x - x0) * (y - y0)) / sum(w * (x - x0) * (x - x0)) END AS run_rt
FROM centred
GROUP BY run_id, grid_rt"""
