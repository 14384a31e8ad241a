"""DuckDB SQL reference queries for the `alignment` jobs."""

from ionloom.plans.peakgroups_sql import PASSING_PEAKGROUPS

_ORDER_BY_BEST = "ORDER BY qvalue, score DESC NULLS LAST, feature_id"


def time_mappings_sql(peakgroups_query: str) -> str:
    return f"""
WITH passing AS ({peakgroups_query}), best AS (
    SELECT * FROM passing WHERE decoy = 0
    QUALIFY row_number() OVER (PARTITION BY run_id, precursor_id {_ORDER_BY_BEST}) = 1
), base AS (
    SELECT run_id AS base_run_id FROM best GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1
), fits AS (
    SELECT own.run_id, count(*) AS n, regr_slope(other.rt, own.rt) AS a, regr_intercept(other.rt, own.rt) AS b,
        count(DISTINCT own.rt) > 1 AND own.run_id <> any_value(other.run_id) AS usable
    FROM best own JOIN best other USING (precursor_id) JOIN base ON other.run_id = base_run_id
    GROUP BY own.run_id
)
SELECT run_id, (FROM base) AS base_run_id, coalesce(n, 0) AS n_anchors, if(usable, a, 1e0) AS slope,
    if(usable, b, 0e0) AS intercept, coalesce(usable, false) AS fitted
FROM (SELECT DISTINCT run_id FROM passing) LEFT JOIN fits USING (run_id)"""


def matched_peakgroups_sql(peakgroups_query: str) -> str:
    return f"""
WITH candidates AS ({peakgroups_query}), aligned AS (
    SELECT *, intercept + slope * rt AS aligned_rt
    FROM candidates JOIN ({time_mappings_sql("FROM candidates")}) USING (run_id)
), seeded AS (
    SELECT *, first(feature_id) OVER best AS seed, first(aligned_rt) OVER best AS seed_rt
    FROM aligned
    WINDOW best AS (PARTITION BY precursor_id {_ORDER_BY_BEST})
)
SELECT run_id, precursor_id, feature_id, decoy, rt, aligned_rt, intensity, qvalue, feature_id = seed AS is_seed
FROM seeded
WHERE abs(aligned_rt - seed_rt) <= 30
QUALIFY row_number() OVER (PARTITION BY run_id, precursor_id {_ORDER_BY_BEST}) = 1"""


def best_targets_sql(peakgroups_query: str) -> str:
    return f"""
SELECT run_id, precursor_id, feature_id, rt FROM ({peakgroups_query}) WHERE decoy = 0
QUALIFY row_number() OVER (PARTITION BY run_id, precursor_id {_ORDER_BY_BEST}) = 1"""


def chained_times_sql(best_targets_query: str, analyte: str = "precursor_id") -> str:
    """Build the chained alignment query. Each iteration of the recursive CTE contains all runs aligned so far."""
    return f"""
WITH RECURSIVE best AS MATERIALIZED ({best_targets_query}), steps AS (
    (
        SELECT 0 AS step, run_id, 0 AS depth, 0::BIGINT AS n, 1e0 AS a, 0e0 AS b
        FROM best GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1
    ) UNION ALL (
        WITH known AS (
            SELECT {analyte}, max(step) + 1 AS step, median(b + a * rt) AS reference
            FROM best JOIN steps USING (run_id) GROUP BY {analyte}
        ), fits AS (
            SELECT step, run_id, step, count(*), regr_slope(reference, rt), regr_intercept(reference, rt)
            FROM best ANTI JOIN steps USING (run_id) JOIN known USING ({analyte})
            GROUP BY step, run_id HAVING min(rt) < max(rt)
        )
        FROM fits UNION ALL SELECT * REPLACE (step + 1 AS step) FROM steps WHERE EXISTS (FROM fits)
    )
)
SELECT run_id, precursor_id, feature_id, rt, depth, coalesce(n, 0) AS n_anchors, coalesce(a, 1) AS slope,
    coalesce(b, 0) AS intercept, intercept + slope * rt AS aligned_rt
FROM best LEFT JOIN (FROM steps WHERE step = depth) USING (run_id)"""


CHAINED_TIMES = chained_times_sql(best_targets_sql(PASSING_PEAKGROUPS))
TIME_MAPPINGS = time_mappings_sql(PASSING_PEAKGROUPS)
MATCHED_PEAKGROUPS = matched_peakgroups_sql(PASSING_PEAKGROUPS)
