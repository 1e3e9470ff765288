"""DuckDB expressions and CTEs shared by the ``*_sql`` modules."""

FRAUD_MEASURES = """
    count(*) AS total_transactions,
    count(*) FILTER (class = 1) AS fraud_count,
    count(*) FILTER (class = 1) / nullif(count(class), 0) AS fraud_rate"""

TEXT_COLUMNS = ("device_id", "source", "browser", "sex")


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    pattern = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{pattern}|{pattern}$', '', 'g')"


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({expr}::DOUBLE) THEN {expr} END"


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a timestamp, yielding null unless the string round-trips exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN {parsed} END"
    )


def truncate_to_bigint(expr: str) -> str:
    """Return SQL that truncates a double toward zero to a BIGINT, yielding null on overflow."""
    return f"try_cast(trunc({expr}) AS BIGINT)"


def commonest(column: str, table: str) -> str:
    """Return a subquery for the mode of a column, breaking ties by the smallest value."""
    return f"""(
        SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def impute_missing(
    table: str,
    float_cols: tuple[str, ...],
    text_cols: tuple[str, ...],
    target: str = "",
) -> str:
    """Return SQL that imputes nulls in ``target`` (default ``table``) with ``table``'s medians and modes."""
    fill_exprs = [
        f"coalesce(user_id, (SELECT floor(median(user_id))::BIGINT FROM {table})) AS user_id",
        f"coalesce(class, (SELECT floor(median(class))::INT FROM {table})) AS class",
        *[
            f"coalesce({c}::DOUBLE, (SELECT median({c}) FROM {table})) AS {c}"
            for c in float_cols
        ],
        *[f"coalesce({c}, {commonest(c, table)}) AS {c}" for c in text_cols],
    ]
    return f"SELECT * REPLACE ({', '.join(fill_exprs)}) FROM {target or table}"


def join_country(table: str) -> str:
    """Return SQL that adds each row's country using an as-of join to the IP ranges."""
    return f"""
    SELECT t.* EXCLUDE (address), coalesce(
        CASE WHEN t.address <= r.upper_bound_ip_address THEN r.country END, 'Unknown') AS country
    FROM (SELECT *, {truncate_to_bigint("ip_address")} AS address FROM {table}) t
    ASOF LEFT JOIN (
        SELECT * FROM ip_ranges QUALIFY 1 = row_number() OVER (
            PARTITION BY lower_bound_ip_address
            ORDER BY upper_bound_ip_address DESC, country DESC NULLS LAST)
    ) r ON t.address >= r.lower_bound_ip_address"""


def rolling_count(key: str = "user_id", hours: int = 24) -> str:
    """Return SQL that counts rows with the same key in the ``hours`` before ``purchase_time``."""
    return f"""CASE WHEN {key} IS NULL OR purchase_time IS NULL THEN 0 ELSE count(*) OVER (
        PARTITION BY {key} ORDER BY purchase_time
        RANGE BETWEEN INTERVAL {hours} HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) END"""


PURCHASES = "purchases AS (SELECT DISTINCT * FROM shop_transactions)"

TYPED_PURCHASES = f"""typed AS (
    SELECT * REPLACE (
        {nan_to_null("purchase_value")} AS purchase_value,
        {nan_to_null("ip_address")} AS ip_address,
        {", ".join(f"{strip_whitespace(name)} AS {name}" for name in TEXT_COLUMNS)})
    FROM shop_transactions)"""

CLEAN_PURCHASES = f"""{TYPED_PURCHASES},
filled AS ({impute_missing("typed", ("purchase_value", "age", "ip_address"), TEXT_COLUMNS)}),
complete AS (SELECT DISTINCT * FROM filled WHERE COLUMNS(*) IS NOT NULL),
clean AS ({join_country("complete")})"""

TIME_FEATURES = """
    hour(purchase_time)::INT AS hour_of_day,
    (isodow(purchase_time) - 1)::INT AS day_of_week,
    CASE WHEN purchase_time < signup_time THEN 0
        ELSE (epoch_us(purchase_time) - epoch_us(signup_time)) / 1e6 END AS time_since_signup"""

FEATURED_PURCHASES = f"""{CLEAN_PURCHASES},
featured AS (SELECT *, {TIME_FEATURES}, {rolling_count()} AS txn_count_24h FROM clean)"""

UPDATED_PURCHASES = """updated AS (
    SELECT * FROM (FROM shop_transactions UNION ALL BY NAME FROM shop_updates)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY txn_id ORDER BY received_at DESC NULLS LAST, update_id DESC))"""

UNPIVOTED_EXAMPLES = """cells AS (
    SELECT row_id, split, class, feature, feature_no, feature_value
    FROM (SELECT *, unnest(features) AS feature_value, unnest(range(len(features))) AS feature_no
          FROM model_rows)
    JOIN model_features USING (feature_no))"""

SCORE_SWEEP = """usable AS (
    SELECT DISTINCT * FROM model_scores
    WHERE class IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1),
sweep AS (
    SELECT model_name, score AS threshold,
        row_number() OVER downwards AS point_no,
        sum(sum(class)) OVER downwards::BIGINT AS tp,
        sum(sum(1 - class)) OVER downwards::BIGINT AS fp,
        sum(sum(class)) OVER (PARTITION BY model_name)::BIGINT AS frauds,
        sum(sum(1 - class)) OVER (PARTITION BY model_name)::BIGINT AS legit
    FROM usable GROUP BY model_name, score
    WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC))"""

CASE_TYPES = """(
    VALUES (1, 'true_positive', 1, 1), (2, 'false_positive', 0, 1), (3, 'false_negative', 1, 0)
) kinds (case_no, case_name, class, wanted)"""


def ranking_metrics(table: str, keys: str) -> str:
    """Return SQL that computes ROC AUC (from rank sums), average precision and F1 per group."""
    return f"""
    SELECT {keys}, count(*) AS total_rows, sum(class)::BIGINT AS fraud_count,
        (sum(class * midrank) - sum(class) * (sum(class) + 1) / 2)
            / nullif(sum(class) * sum(1 - class), 0) AS auc_roc,
        coalesce(avg(precision_here) FILTER (class = 1), 0) AS auc_pr,
        coalesce(2 * count(*) FILTER (class = 1 AND score >= 0.5)
            / nullif(sum(class) + count(*) FILTER (score >= 0.5), 0), 0) AS f1
    FROM (
        SELECT *, avg(class) OVER (PARTITION BY {keys} ORDER BY score DESC) AS precision_here,
            rank() OVER (PARTITION BY {keys} ORDER BY score)
                + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS midrank
        FROM {table})
    GROUP BY {keys}"""


def tree_scores(feature_table: str) -> str:
    """Return recursive CTEs that score an unpivoted feature table by traversing the saved trees."""
    return f"""walk AS (
    SELECT row_id, node_id FROM (SELECT DISTINCT row_id FROM {feature_table}), tree_nodes WHERE depth = 0
    UNION ALL
    SELECT row_id, CASE WHEN feature_value <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN tree_nodes USING (node_id) JOIN {feature_table} USING (row_id, feature)
    WHERE NOT is_leaf),
scores AS (
    SELECT row_id, sum(leaf_value) AS margin, 1 / (1 + exp(-sum(leaf_value))) AS score
    FROM walk JOIN tree_nodes USING (node_id) WHERE is_leaf GROUP BY row_id)"""
