"""DuckDB SQL for the job outputs that do not depend on random sampling."""

from tillwatch.queries import attribution_sql, modelling_sql
from tillwatch.queries import shared_sql as shared

GEO_TABLE_BUILD = f"WITH {shared.CLEAN_PURCHASES} FROM clean"

GEO_TABLE_UPSERT = f"""
WITH {shared.UPDATED_PURCHASES}
SELECT txn_id, user_id, purchase_time, {shared.nan_to_null("purchase_value")} AS purchase_value,
    {shared.nan_to_null("ip_address")} AS ip_address, class, country, update_id AS last_update_id
FROM ({shared.join_country("updated")})
"""

VELOCITY_INCREMENTAL_REFRESH = f"""
WITH {shared.PURCHASES}, {shared.UPDATED_PURCHASES}
SELECT txn_id, old_count, new_count
FROM (SELECT txn_id, {shared.rolling_count()} AS new_count FROM updated)
LEFT JOIN (SELECT txn_id, {shared.rolling_count()} AS old_count FROM purchases) USING (txn_id)
WHERE old_count IS DISTINCT FROM new_count
"""

EDA_REPORT_JOB = f"""
WITH {shared.CLEAN_PURCHASES},
countries AS (SELECT country, {shared.FRAUD_MEASURES} FROM clean GROUP BY country)
SELECT section, item, {shared.FRAUD_MEASURES}
FROM (SELECT *, 'all' AS "all" FROM clean)
    UNPIVOT (item FOR section IN ("all", source, browser, sex))
GROUP BY ALL
UNION ALL (SELECT 'top_count', * FROM countries ORDER BY fraud_count DESC, country LIMIT 15)
UNION ALL (
    SELECT 'top_rate', * FROM countries WHERE total_transactions >= 500
    ORDER BY fraud_rate DESC, country LIMIT 15)
"""

FEATURE_REPORT_JOB = f"""
WITH {shared.FEATURED_PURCHASES},
quotas AS (
    SELECT class, count(*) AS size, sum(count(*)) OVER () AS n, (n + 4) // 5 AS wanted
    FROM featured GROUP BY class),
parts AS (
    SELECT class, size, size * wanted // n + (
        row_number() OVER (ORDER BY size * wanted % n DESC, class)
            <= wanted - sum(size * wanted // n) OVER ())::INT AS test
    FROM quotas),
sizes AS (
    SELECT class, test, size - test AS train, max(size - test) OVER () AS oversampled FROM parts)
SELECT 'hour' AS section, hour_of_day::VARCHAR AS item, {shared.FRAUD_MEASURES}
FROM featured GROUP BY hour_of_day
UNION ALL
SELECT 'weekday', day_of_week::VARCHAR, {shared.FRAUD_MEASURES} FROM featured GROUP BY day_of_week
UNION ALL (
    SELECT 'velocity', txn_count_24h::VARCHAR, {shared.FRAUD_MEASURES}
    FROM featured GROUP BY txn_count_24h ORDER BY txn_count_24h LIMIT 10)
UNION ALL
SELECT 'split', item, sum(n)::BIGINT, sum(n * class)::BIGINT, sum(n * class) / sum(n)
FROM sizes UNPIVOT (n FOR item IN (train, test, oversampled)) GROUP BY item
"""

MODEL_COMPARISON_JOB = f"""
WITH {shared.SCORE_SWEEP},
results AS ({shared.ranking_metrics("usable", "model_name")})
SELECT model_name, total_rows,
    round(auc_roc, 4) AS auc_roc, round(auc_pr, 4) AS auc_pr, round(f1, 4) AS f1,
    1 = row_number() OVER (ORDER BY results.auc_pr DESC, model_name) AS is_best
FROM results
"""

_TREE_SCORE_CTES = f"""inputs AS (
    SELECT txn_id AS row_id, feature, CASE feature
        WHEN 'purchase_value' THEN purchase_value
        WHEN 'age' THEN age
        WHEN 'time_since_signup' THEN time_since_signup
        WHEN 'hour_of_day' THEN hour_of_day
        WHEN 'day_of_week' THEN day_of_week
        WHEN 'txn_count_24h' THEN txn_count_24h
        ELSE (feature IN (
            'source_' || source, 'browser_' || browser, 'sex_' || sex, 'country_' || country))::INT
        END AS feature_value
    FROM featured, (SELECT DISTINCT feature FROM tree_nodes)),
{shared.tree_scores("inputs")}"""

BATCH_SCORING_JOB = f"""
WITH RECURSIVE {shared.FEATURED_PURCHASES}, {_TREE_SCORE_CTES}
SELECT txn_id, country, score, (score >= 0.5)::INT AS prediction
FROM featured JOIN scores ON row_id = txn_id
"""

_NUMERIC_COLUMNS = ("purchase_value", "age", "ip_address")
_COMBINED_PURCHASES = "(FROM typed UNION ALL FROM arrived)"

INCREMENTAL_SCORING_JOB = f"""
WITH RECURSIVE {shared.TYPED_PURCHASES}, {shared.UPDATED_PURCHASES},
arrived AS (
    SELECT * EXCLUDE (update_id, received_at) REPLACE (
        {", ".join(f"{shared.nan_to_null(name)} AS {name}" for name in _NUMERIC_COLUMNS)},
        {", ".join(f"{shared.strip_whitespace(name)} AS {name}" for name in shared.TEXT_COLUMNS)})
    FROM updated ANTI JOIN shop_transactions USING (txn_id)),
filled AS ({shared.impute_missing("typed", _NUMERIC_COLUMNS, shared.TEXT_COLUMNS, _COMBINED_PURCHASES)}),
complete AS (
    SELECT DISTINCT * FROM (SELECT * EXCLUDE (class) FROM filled) WHERE COLUMNS(*) IS NOT NULL),
featured AS (
    SELECT *, {shared.TIME_FEATURES}, {shared.rolling_count()} AS txn_count_24h
    FROM ({shared.join_country("complete")})
    QUALIFY txn_id IN (SELECT txn_id FROM arrived)),
{_TREE_SCORE_CTES}
SELECT txn_id, purchase_value, age, country, txn_count_24h, score, (score >= 0.5)::INT AS prediction
FROM featured JOIN scores ON row_id = txn_id
"""

MODEL_EVALUATION_JOB = f"""
WITH tested AS (
    SELECT model_name, class, round(score, 12) AS score
    FROM (
        SELECT 'boosted' AS model_name, * FROM ({modelling_sql.SCORE_WITH_SAVED_TREES})
        UNION ALL SELECT 'logistic', * FROM ({modelling_sql.SCORE_WITH_SAVED_LINEAR}))
    JOIN model_rows USING (row_id) WHERE split = 'test'),
outcomes AS (
    SELECT model_name, threshold,
        count(*) FILTER (class = 1 AND score >= threshold) AS tp,
        count(*) FILTER (class = 0 AND score >= threshold) AS fp,
        count(*) FILTER (class = 1 AND score < threshold) AS fn,
        count(*) FILTER (class = 0 AND score < threshold) AS tn
    FROM tested, (SELECT unnest([0.3, 0.5, 0.7]::DOUBLE[]) AS threshold) GROUP BY ALL)
SELECT outcomes.*,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, auc_roc, auc_pr
FROM outcomes JOIN ({shared.ranking_metrics("tested", "model_name")}) USING (model_name)
"""

CUSTOM_ENCODING_JOB = f"""
WITH {shared.PURCHASES},
labelled AS (
    SELECT {shared.strip_whitespace("country")} AS country, {shared.strip_whitespace("source")} AS source,
        txn_id IN (SELECT txn_id FROM shop_updates WHERE class = 1) AS charged_back
    FROM ({shared.join_country("purchases")})),
indicators AS (
    SELECT name, value, count(*) AS true_rows, count(*) FILTER (charged_back) AS positive_rows
    FROM labelled UNPIVOT (value FOR name IN (country, source)) GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY value) > 1)
SELECT (row_number() OVER (ORDER BY name, value) - 1)::INT AS column_no,
    name || '_' || value AS column_name, true_rows,
    (SELECT count(*) FROM labelled) - true_rows AS false_rows, positive_rows
FROM indicators
"""

EXPLAIN_JOB = f"""
WITH {attribution_sql.TREE_EXPLANATIONS}
SELECT 'case' AS section, case_no AS rank, case_name AS name, row_id, score AS value FROM cases
UNION ALL
SELECT 'driver', rank, feature, NULL, mean_abs_contribution FROM influence WHERE rank <= 5
UNION ALL
SELECT 'gain', rank, feature, NULL, total_gain FROM ({attribution_sql.GAIN_IMPORTANCE})
WHERE rank <= 10
"""
