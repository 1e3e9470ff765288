"""DuckDB reference queries for fraud rates and distributions."""

from tillwatch.queries import shared_sql as shared

_COUNTRIES_CTE = f"""{shared.PURCHASES},
countries AS (
    SELECT country, {shared.FRAUD_MEASURES}
    FROM ({shared.join_country("purchases")}) GROUP BY country)"""

_VELOCITIES_SQL = (
    f"SELECT class, {shared.rolling_count()} AS txn_count_24h FROM purchases"
)


def _histogram_sql(source_sql: str, bins: int) -> str:
    """Build histogram SQL over a query with the columns ``column_name``, ``class`` and ``x``."""
    return f"""
    WITH {shared.PURCHASES},
    cells AS (
        SELECT * REPLACE (x::DOUBLE AS x) FROM ({source_sql}) WHERE class IN (0, 1) AND isfinite(x)),
    spans AS (
        SELECT column_name, class, count(*) AS size,
            min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
        FROM cells GROUP BY ALL),
    counts AS (
        SELECT column_name, class, least(floor((x - lo) * {bins} / (hi - lo)), {bins - 1}) AS bin,
            count(*) AS found
        FROM cells JOIN spans USING (column_name, class) GROUP BY ALL)
    SELECT column_name, class, bin::INT AS bin,
        lo + bin * (hi - lo) / {bins} AS bin_lower,
        lo + (bin + 1) * (hi - lo) / {bins} AS bin_upper,
        coalesce(found, 0) AS row_count, row_count / (size * (hi - lo) / {bins}) AS density
    FROM (SELECT *, unnest(range({bins})) AS bin FROM spans)
    LEFT JOIN counts USING (column_name, class, bin)"""


CLASS_DISTRIBUTION = f"""
WITH {shared.PURCHASES}
SELECT class, count(*) AS row_count,
    round(100 * count(*) / sum(count(*)) OVER (), 1) AS share_pct,
    round(max(count(*)) OVER () / min(count(*)) OVER (), 2) AS imbalance_ratio,
    (SELECT round(100 * count(*) FILTER (class = 1) / count(*), 3) FROM purchases) AS fraud_pct
FROM purchases WHERE class IS NOT NULL GROUP BY class
"""

COUNTRY_FRAUD_STATS = f"""
WITH {_COUNTRIES_CTE}
SELECT *, count(*) OVER () AS country_count FROM countries
"""

TOP_COUNTRIES_BY_FRAUD_COUNT = f"""
WITH {_COUNTRIES_CTE}
SELECT row_number() OVER (ORDER BY fraud_count DESC, country)::INT AS rank, *
FROM countries QUALIFY rank <= 15
"""

TOP_COUNTRIES_BY_FRAUD_RATE = f"""
WITH {_COUNTRIES_CTE}
SELECT row_number() OVER (ORDER BY fraud_rate DESC, country)::INT AS rank, *
FROM countries WHERE total_transactions >= 100 AND fraud_rate IS NOT NULL QUALIFY rank <= 15
"""

FRAUD_RATE_BY_CATEGORY = f"""
WITH {shared.PURCHASES}
SELECT column_name, {shared.strip_whitespace("text")} AS category, {shared.FRAUD_MEASURES}
FROM purchases UNPIVOT (text FOR column_name IN (source, browser, sex)) GROUP BY ALL
"""

TOP_CATEGORY_VALUES = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY total_transactions DESC, category)::INT
        AS rank,
    category, total_transactions AS row_count
FROM ({FRAUD_RATE_BY_CATEGORY}) QUALIFY rank <= 8
"""

FRAUD_RATE_BY_HOUR_AND_WEEKDAY = f"""
WITH {shared.PURCHASES}
SELECT dimension, slot, {shared.FRAUD_MEASURES}
FROM (SELECT class, {shared.TIME_FEATURES} FROM purchases)
    UNPIVOT (slot FOR dimension IN (hour_of_day, day_of_week))
GROUP BY ALL
"""

FRAUD_RATE_BY_VELOCITY = f"""
WITH {shared.PURCHASES}
SELECT txn_count_24h, {shared.FRAUD_MEASURES} FROM ({_VELOCITIES_SQL})
GROUP BY txn_count_24h ORDER BY txn_count_24h LIMIT 10
"""

SHARED_DEVICES = f"""
WITH {shared.PURCHASES}
SELECT {shared.strip_whitespace("device_id")} AS device_id, count(DISTINCT user_id) AS accounts,
    {shared.FRAUD_MEASURES}
FROM purchases WHERE {shared.strip_whitespace("device_id")} <> '' GROUP BY 1 HAVING accounts >= 2
"""

_VALUES_AND_AGES_SQL = """
    SELECT unnest(['purchase_value', 'age']) AS column_name, class,
        unnest([purchase_value, age]) AS x
    FROM purchases"""

VALUE_AND_AGE_HISTOGRAMS = (
    f"SELECT * EXCLUDE (density) FROM ({_histogram_sql(_VALUES_AND_AGES_SQL, 40)})"
)

_SIGNUP_DELAYS_SQL = f"""
    SELECT '' AS column_name, class, {shared.TIME_FEATURES}, time_since_signup / 3600 AS x
    FROM purchases"""

SIGNUP_DELAY_DENSITY = (
    f"SELECT * EXCLUDE (column_name) FROM ({_histogram_sql(_SIGNUP_DELAYS_SQL, 50)})"
)

_VELOCITY_COUNTS_SQL = (
    f"SELECT '' AS column_name, class, txn_count_24h AS x FROM ({_VELOCITIES_SQL})"
)

VELOCITY_HISTOGRAM = f"SELECT * EXCLUDE (column_name, density) FROM ({_histogram_sql(_VELOCITY_COUNTS_SQL, 20)})"
