"""DuckDB SQL for the purchase feature engineering queries."""

from tillwatch.queries import shared_sql as shared

IP_TO_INTEGER = rf"""
SELECT ip_address, CASE
    WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN {shared.truncate_to_bigint("try_cast(text AS DOUBLE)")}
    WHEN regexp_full_match(text, '\d+\.\d+\.\d+\.\d+') THEN try_cast(
        split_part(text, '.', 1)::HUGEINT * 16777216 + split_part(text, '.', 2)::HUGEINT * 65536
        + split_part(text, '.', 3)::HUGEINT * 256 + split_part(text, '.', 4)::HUGEINT AS BIGINT)
    END AS ip_int,
    count(*) AS row_count
FROM (SELECT ip_address, {shared.strip_whitespace("ip_address")} AS text FROM legacy_transactions)
WHERE ip_address IS NOT NULL GROUP BY ALL
"""

GEOLOCATE_TRANSACTIONS = f"""
WITH {shared.PURCHASES}
SELECT txn_id, {shared.truncate_to_bigint("ip_address")} AS ip_int, country
FROM ({shared.join_country("purchases")})
"""

TIME_FEATURES = f"""
WITH {shared.PURCHASES}
SELECT txn_id, {shared.TIME_FEATURES}, time_since_signup / 3600 AS hours_since_signup FROM purchases
"""

VELOCITY_24H = f"""
WITH {shared.PURCHASES}
SELECT txn_id, user_id, purchase_time, {shared.rolling_count()} AS txn_count_24h FROM purchases
"""

VELOCITY_BY_DEVICE_AND_ADDRESS = f"""
WITH {shared.PURCHASES}
SELECT txn_id,
    {shared.rolling_count("device", 1)} AS device_count_1h,
    {shared.rolling_count("device", 24)} AS device_count_24h,
    {shared.rolling_count("address", 1)} AS address_count_1h,
    {shared.rolling_count("address", 24)} AS address_count_24h
FROM (SELECT *, {shared.strip_whitespace("device_id")} AS device,
        {shared.truncate_to_bigint("ip_address")} AS address FROM purchases)
"""

ONE_HOT_ENCODE = f"""
WITH {shared.PURCHASES},
held AS (
    SELECT txn_id, ['source_' || {shared.strip_whitespace("source")},
        'browser_' || {shared.strip_whitespace("browser")}, 'sex_' || {shared.strip_whitespace("sex")}] AS own
    FROM purchases),
kept AS (
    SELECT * FROM (SELECT DISTINCT unnest([1, 2, 3]) AS place, unnest(own) AS name FROM held)
    WHERE name IS NOT NULL QUALIFY name > min(name) OVER (PARTITION BY place)),
layout AS (SELECT coalesce(list(name ORDER BY place, name), []) AS names FROM kept)
SELECT txn_id,
    [list_contains(own, name)::INT FOR name IN names] AS encoded,
    [name FOR name IN names IF list_contains(own, name)] AS active_names
FROM held, layout
"""

_INDICATOR_EXPRS = [
    f"CASE WHEN {name} > min({name}) OVER () THEN '{name}_' || {name} END"
    for name in ("source", "browser", "sex", "country")
]

FEATURE_MATRIX = f"""
WITH {shared.FEATURED_PURCHASES},
marked AS (SELECT *, [{", ".join(_INDICATOR_EXPRS)}] AS own FROM featured)
SELECT txn_id, class, purchase_value, age, time_since_signup, hour_of_day, day_of_week,
    txn_count_24h, [name FOR name IN own IF name IS NOT NULL] AS indicators,
    (SELECT 6 + count(DISTINCT name) FROM (SELECT unnest(own) AS name FROM marked))::INT
        AS feature_count
FROM marked
"""
