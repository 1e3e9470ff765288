"""DuckDB SQL for the training data preparation queries that do not depend on random sampling."""

from tillwatch.queries import shared_sql as shared

_SCALED_CTES = f"""{shared.UNPIVOTED_EXAMPLES},
scaler AS (
    SELECT feature_no, avg(feature_value) AS center,
        coalesce(nullif(stddev_pop(feature_value), 0), 1) AS spread
    FROM cells WHERE split = 'train' GROUP BY feature_no),
scaled AS (
    SELECT *, (feature_value - center) / spread AS z FROM cells JOIN scaler USING (feature_no))"""

STANDARDIZE_FEATURES = f"""
WITH {_SCALED_CTES}
SELECT row_id, split, class, list(z ORDER BY feature_no) AS features FROM scaled GROUP BY ALL
"""

SPLIT_REPORT = f"""
WITH {_SCALED_CTES}
SELECT split,
    count(DISTINCT row_id) FILTER (class = 0) AS legit_rows,
    count(DISTINCT row_id) FILTER (class = 1) AS fraud_rows,
    avg(class) AS fraud_rate,
    if(split = 'train' AND legit_rows > 0, greatest(legit_rows, fraud_rows), legit_rows)
        AS legit_after,
    if(split = 'train' AND fraud_rows > 0, greatest(legit_rows, fraud_rows), fraud_rows)
        AS fraud_after,
    round(avg(z), 4) AS scaled_mean, round(stddev_pop(z), 4) AS scaled_std
FROM scaled GROUP BY split
"""

BALANCED_CLASS_WEIGHTS = """
SELECT row_id, class,
    count(*) OVER () / (count(DISTINCT class) OVER () * count(*) OVER (PARTITION BY class))
        AS weight
FROM model_rows WHERE split = 'train'
"""

PROCESSED_SPLITS_STORE = """
SELECT unnest(if(split = 'test', ['test', 'test_csv'], ['train'])) AS store, row_id, class, features
FROM model_rows
"""
