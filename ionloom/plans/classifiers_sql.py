"""DuckDB SQL reference queries for the jobs in `classifiers`."""

from ionloom.plans.common_sql import linear_score, models, qvalues
from ionloom.plans.training_sql import TRAINING_SET
from ionloom.schemas import CLASSIFIER_IDS, CLASSIFIER_INPUTS, FRAGMENT_SUBSCORES

CLASSIFIER_ROWS = f"""
SELECT file_id AS run_id, feature_id, transition_id, {", ".join(FRAGMENT_SUBSCORES)}, rt_end - rt_start AS rt_length,
    1 - decoy AS target, {" + ".join(FRAGMENT_SUBSCORES)} IS NOT NULL AS is_complete
FROM ({TRAINING_SET})"""

ZERO_COUNTS = f"""
SELECT run_id, column_name, count(*) AS n_rows, count(*) FILTER (x = 0) AS n_zero,
    count(*) FILTER (x IS NULL) AS n_missing, n_zero = n_rows AS all_zero
FROM ({CLASSIFIER_ROWS}) UNPIVOT INCLUDE NULLS (x FOR column_name IN ({", ".join(CLASSIFIER_INPUTS)}, target))
GROUP BY run_id, column_name"""

SCALER = f"""
SELECT feature, count(*) AS n_rows, avg(x) AS mean, if(count(DISTINCT x) = 1, 1e0, stddev_pop(x)) AS scale
FROM ({CLASSIFIER_ROWS}) UNPIVOT (x FOR feature IN ({", ".join(CLASSIFIER_INPUTS)}))
WHERE is_complete
GROUP BY feature"""

STANDARDIZED_ROWS = f"""
SELECT run_id, feature_id, transition_id,
    {", ".join(f"({name} - t_{name}.m) / t_{name}.s AS {name}" for name in CLASSIFIER_INPUTS)}, target
FROM ({CLASSIFIER_ROWS}) JOIN {models(CLASSIFIER_INPUTS)} ON model_id = 'baseline'
WHERE is_complete"""

DECISION_SCORES = f"""
SELECT model_id, run_id, feature_id, transition_id, target, {linear_score(CLASSIFIER_INPUTS)} AS score,
    (score > 0)::INT AS predicted
FROM ({CLASSIFIER_ROWS}) JOIN {models(CLASSIFIER_INPUTS)} ON model_id IN {CLASSIFIER_IDS}
WHERE is_complete"""

PREDICTION_METRICS = f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS label_auc
FROM (
    SELECT model_id,
        count(*) FILTER (target = 1 AND predicted = 1) AS tp, count(*) FILTER (target = 0 AND predicted = 1) AS fp,
        count(*) FILTER (target = 1 AND predicted = 0) AS fn, count(*) FILTER (target = 0 AND predicted = 0) AS tn
    FROM ({DECISION_SCORES})
    GROUP BY model_id
)"""

ROC_POINTS = f"""
SELECT *, tp / nullif(max(tp) OVER model, 0) AS tpr, fp / nullif(max(fp) OVER model, 0) AS fpr,
    tp / (tp + fp) AS precision
FROM (
    SELECT DISTINCT model_id, score AS threshold,
        (sum(target) OVER above)::BIGINT AS tp, (sum(1 - target) OVER above)::BIGINT AS fp
    FROM ({DECISION_SCORES})
    WINDOW above AS (PARTITION BY model_id ORDER BY score DESC)
)
WINDOW model AS (PARTITION BY model_id)"""

ROC_AREAS = f"""
WITH steps AS (
    SELECT model_id, run_id, score, sum(target) AS targets, sum(1 - target) AS decoys
    FROM ({DECISION_SCORES})
    GROUP BY GROUPING SETS ((model_id, run_id, score), (model_id, score))
)
SELECT model_id, run_id, sum(targets)::BIGINT AS n_targets, sum(decoys)::BIGINT AS n_decoys,
    sum(targets * (at_or_below - decoys / 2)) / nullif(sum(targets) * sum(decoys), 0) AS auc
FROM (SELECT *, sum(decoys) OVER (PARTITION BY model_id, run_id ORDER BY score) AS at_or_below FROM steps)
GROUP BY model_id, run_id"""

PRECISION_THRESHOLDS = f"""
WITH points AS ({ROC_POINTS}), lowest AS (
    FROM points WHERE precision >= 9e-1 QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY threshold) = 1
)
SELECT model_id, threshold, tp, fp, precision, tpr AS recall
FROM (SELECT DISTINCT model_id FROM points) LEFT JOIN lowest USING (model_id)"""


def _inferred_labels_sql(partition_clause: str) -> str:
    return f"""
SELECT *, CASE WHEN p >= t1 AND 1 - p >= t0 THEN (p > 1 - p)::INT WHEN p >= t1 THEN 1 WHEN 1 - p >= t0 THEN 0 END
    AS inferred
FROM (
    SELECT *, avg(1 - p) FILTER (target = 0) OVER ({partition_clause}) AS t0, avg(p) FILTER (target = 1) OVER ({partition_clause}) AS t1
    FROM (SELECT *, 1 / (1 + exp(-score)) AS p FROM ({DECISION_SCORES}) WHERE model_id = 'baseline')
)"""


CONFIDENT_JOINT = f"""
SELECT run_id, (cell // 2)::INT AS given_label, (cell % 2)::INT AS inferred_label,
    count(*) FILTER (2 * target + inferred = cell) AS n_rows, max(if(cell % 2 = 1, t1, t0)) AS threshold
FROM (SELECT *, unnest(range(4)) AS cell FROM ({_inferred_labels_sql("PARTITION BY run_id")}))
GROUP BY run_id, cell"""

LABEL_ISSUES = f"""
SELECT *, row_number() OVER (PARTITION BY target ORDER BY self_confidence, feature_id, transition_id) AS issue_rank
FROM (
    SELECT run_id, feature_id, transition_id, target, if(target = 1, p, 1 - p) AS self_confidence
    FROM ({_inferred_labels_sql("")})
    WHERE inferred <> target
)"""

ENSEMBLE_SCORES = qvalues(
    f"""
SELECT run_id, feature_id, transition_id, target, score
FROM ({CLASSIFIER_ROWS})
LEFT JOIN (SELECT feature_id, transition_id, median(score) AS score FROM ({DECISION_SCORES}) GROUP BY ALL)
    USING (feature_id, transition_id)""",
    "run_id",
    decoy="1 - target",
)
