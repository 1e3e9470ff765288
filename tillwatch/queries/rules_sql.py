"""DuckDB SQL for the risk rule queries."""

from tillwatch.queries import shared_sql as shared

_RULE_FLAG_CTES = f"""{shared.PURCHASES},
fired AS (
    SELECT txn_id, class,
        (purchase_time < signup_time + INTERVAL 30 MINUTE) IS TRUE AS signup_30m,
        (purchase_time < signup_time + INTERVAL 1 HOUR) IS TRUE AS signup_1h,
        {shared.rolling_count(hours=1)} >= 3 AS velocity_1h,
        {shared.rolling_count(hours=24)} >= 3 AS velocity_24h,
        (hour(purchase_time) < 5) IS TRUE AS night_00_05,
        (hour(purchase_time) NOT BETWEEN 5 AND 21) IS TRUE AS night_22_05,
        (age < 25) IS TRUE AS age_under_25
    FROM purchases)"""

RISK_RULE_FLAGS = f"""
WITH {_RULE_FLAG_CTES}
SELECT txn_id, signup_30m AS new_account, velocity_1h AS high_velocity, night_00_05 AS night,
    age_under_25 AS young,
    new_account::INT + high_velocity::INT + night::INT + young::INT AS flag_count
FROM fired
"""

RISK_RULE_BACKTEST = f"""
WITH {_RULE_FLAG_CTES}
SELECT rule, count(*) FILTER (fires) AS flagged,
    count(*) FILTER (fires AND class = 1) AS frauds_caught,
    coalesce(avg(class) FILTER (fires), 0) AS precision,
    coalesce(avg(fires::INT) FILTER (class = 1), 0) AS recall
FROM fired UNPIVOT (fires FOR rule IN (COLUMNS(* EXCLUDE (txn_id, class))))
WHERE class IN (0, 1) GROUP BY rule
"""

COUNTRY_RISK_TIERS = f"""
WITH {shared.PURCHASES},
rated AS (
    SELECT txn_id, country, avg((class = 1)::INT) OVER same_country AS country_fraud_rate,
        country <> 'Unknown' AND count(*) OVER same_country >= 100
            AND count(class) OVER same_country > 0 AS is_rated
    FROM ({shared.join_country("purchases")}) WINDOW same_country AS (PARTITION BY country)),
heights AS (
    SELECT country_fraud_rate, CASE WHEN count(*) OVER () > 1
        THEN percent_rank() OVER (ORDER BY country_fraud_rate) END AS height
    FROM (SELECT DISTINCT country_fraud_rate FROM rated WHERE is_rated))
SELECT rated.*, CASE WHEN NOT is_rated THEN 'unrated' WHEN height < 1 / 3 THEN 'low'
    WHEN height > 2 / 3 THEN 'high' ELSE 'medium' END AS risk_tier
FROM rated LEFT JOIN heights USING (country_fraud_rate)
"""

VELOCITY_BLOCK_LIST = f"""
WITH {shared.PURCHASES}
SELECT user_id, count(*) AS breach_count, min(purchase_time) AS first_breach,
    max(purchase_time) AS last_breach, max(recent) AS peak_count
FROM (SELECT *, {shared.rolling_count(hours=1)} AS recent FROM purchases)
WHERE recent >= 3 GROUP BY user_id
"""
