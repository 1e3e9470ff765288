"""DuckDB reference queries for model evaluation metrics over logged scores."""

from tillwatch.queries import shared_sql as shared

_PREDICTIONS_CTE = f"""{shared.SCORE_SWEEP},
decided AS (SELECT *, (score >= 0.5)::INT AS prediction FROM usable)"""

CONFUSION_MATRIX = f"""
WITH {_PREDICTIONS_CTE}
SELECT model_name, cell.class, cell.prediction,
    count(*) FILTER (cell.class = d.class AND cell.prediction = d.prediction) AS row_count
FROM decided d, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell (class, prediction) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {_PREDICTIONS_CTE},
classes AS (
    SELECT model_name, label::VARCHAR AS item,
        coalesce(avg((class = label)::INT) FILTER (prediction = label), 0) AS p,
        coalesce(avg((prediction = label)::INT) FILTER (class = label), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
        count(*) FILTER (class = label) AS n
    FROM decided, (VALUES (0), (1)) labels (label)
    WHERE label IN (class, prediction) GROUP BY model_name, label)
SELECT model_name, item, p AS precision, r AS recall, f1, n AS support FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f1), sum(n)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f1 * n) / sum(n),
    sum(n)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((class = prediction)::INT), count(*)
FROM decided GROUP BY 1
"""

SCORE_CALIBRATION = f"""
WITH {shared.SCORE_SWEEP}
SELECT model_name, least(floor(score * 10), 9)::INT AS band, count(*) AS total_rows,
    avg(score) AS mean_score, avg(class) AS fraud_rate
FROM usable GROUP BY ALL
"""

PRECISION_RECALL_CURVE = f"""
WITH {shared.SCORE_SWEEP}
SELECT model_name, point_no, threshold, tp / (tp + fp) AS precision,
    if(frauds = 0, 1, tp / frauds) AS recall
FROM sweep
UNION ALL SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM sweep
"""

ROC_CURVE = f"""
WITH {shared.SCORE_SWEEP}
SELECT model_name, point_no, threshold, tp, fp,
    tp / nullif(frauds, 0) AS tpr, fp / nullif(legit, 0) AS fpr
FROM (FROM sweep UNION ALL SELECT DISTINCT model_name, NULL, 0, 0, 0, frauds, legit FROM sweep)
"""

CV_SUMMARY = f"""
WITH {shared.SCORE_SWEEP},
folds AS (FROM ({shared.ranking_metrics("usable", "model_name, fold")}) WHERE fold IS NOT NULL)
SELECT model_name, metric, count(*)::INT AS fold_count, avg(x) AS mean, stddev_pop(x) AS std,
    printf('%.4f ± %.4f', round(mean, 4), round(std, 4)) AS summary
FROM folds UNPIVOT (x FOR metric IN (auc_pr, f1)) GROUP BY model_name, metric
"""

_MEDIAN_PREDICTIONS_CTE = f"""{shared.SCORE_SWEEP},
decided AS (
    SELECT *, (score >= threshold)::INT AS prediction
    FROM (SELECT *, median(score) OVER (PARTITION BY model_name) AS threshold FROM usable))"""

MEDIAN_THRESHOLD = f"""
WITH {_MEDIAN_PREDICTIONS_CTE}
SELECT model_name, threshold, sum(prediction)::BIGINT AS predicted_frauds, count(*) AS total_rows
FROM decided GROUP BY ALL
"""

BEST_F1_THRESHOLD = f"""
WITH {shared.SCORE_SWEEP},
defaults AS (
    SELECT model_name, f1 AS default_f1 FROM ({shared.ranking_metrics("usable", "model_name")}))
SELECT model_name, threshold, tp, fp, frauds - tp AS fn, 2 * tp / (tp + fp + frauds) AS f1,
    default_f1
FROM sweep JOIN defaults USING (model_name)
QUALIFY 1 = row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold DESC)
"""

EXAMPLE_CASES = f"""
WITH {_MEDIAN_PREDICTIONS_CTE}
SELECT model_name, case_name, txn_id, class, prediction, score, threshold,
    prediction <> wanted AS is_fallback
FROM decided JOIN {shared.CASE_TYPES} USING (class)
QUALIFY 1 = row_number() OVER (PARTITION BY model_name, case_name ORDER BY is_fallback, txn_id)
"""

MODEL_METRICS_BY_COUNTRY = f"""
WITH {shared.SCORE_SWEEP}, {shared.PURCHASES},
addressed AS (SELECT usable.*, ip_address FROM usable LEFT JOIN purchases USING (txn_id)),
placed AS ({shared.join_country("addressed")})
SELECT * EXCLUDE (f1) FROM ({shared.ranking_metrics("placed", "model_name, country")})
"""
