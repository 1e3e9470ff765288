"""DuckDB SQL for the profiling and cleaning queries."""

from tillwatch.queries import shared_sql as shared

_LEGACY_TEXT_COLUMNS = (*shared.TEXT_COLUMNS, "ip_address")
_CARD_NUMERIC_COLUMNS = ("elapsed_s", *(f"v{n}" for n in range(1, 29)), "amount")


def _build_profile_query(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (column_index - 1)::INT AS column_no,
        CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
        count(*) AS row_count,
        count(*) FILTER (cell IS NULL OR (data_type = 'DOUBLE' AND cell LIKE '%nan'))
            AS missing_count
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (FROM duckdb_columns() WHERE table_name = '{table}') USING (column_name)
    GROUP BY ALL"""


COLUMN_PROFILE = f"""
SELECT *, sum(missing_count) OVER (PARTITION BY table_name)::BIGINT AS table_missing
FROM ({" UNION ALL ".join(map(_build_profile_query, ["shop_transactions", "ip_ranges", "card_transactions"]))})
"""

FIX_TYPES = f"""
SELECT * REPLACE (
    {shared.parse_timestamp(shared.strip_whitespace("signup_time"))} AS signup_time,
    {shared.parse_timestamp(shared.strip_whitespace("purchase_time"))} AS purchase_time,
    {shared.nan_to_null("purchase_value")} AS purchase_value,
    {", ".join(f"{shared.strip_whitespace(name)} AS {name}" for name in _LEGACY_TEXT_COLUMNS)})
FROM legacy_transactions
"""

_IMPUTATION_SELECTS = [
    f"'{name}', count(*) - count({name}), median({name}), NULL FROM typed"
    for name in ("user_id", "purchase_value", "age", "ip_address", "class")
] + [
    f"'{name}', count(*) - count({name}), NULL, {shared.commonest(name, 'typed')} FROM typed"
    for name in shared.TEXT_COLUMNS
]

IMPUTATION_VALUES = f"""
WITH {shared.TYPED_PURCHASES}
FROM (SELECT {" UNION ALL SELECT ".join(_IMPUTATION_SELECTS)})
    AS fills (column_name, missing_count, fill_number, fill_text)
"""

REMOVE_DUPLICATES = f"""
SELECT * REPLACE ({shared.nan_to_null("purchase_value")} AS purchase_value), count(*) AS copies
FROM legacy_transactions GROUP BY ALL
"""

_CLEANING_STAGES = f"""
raw AS (
    SELECT * REPLACE ({shared.nan_to_null("purchase_value")} AS purchase_value)
    FROM legacy_transactions),
typed AS ({FIX_TYPES}),
filled AS ({shared.impute_missing("typed", ("purchase_value", "age"), _LEGACY_TEXT_COLUMNS)}),
complete AS (FROM filled WHERE COLUMNS(*) IS NOT NULL),
"distinct" AS (SELECT DISTINCT * FROM complete)"""

CLEAN_TRANSACTIONS = f'WITH {_CLEANING_STAGES} FROM "distinct"'

_STAGE_COUNT_QUERIES = [
    f"""SELECT {stage_no} AS stage_no, '{stage}' AS stage, count(*) AS row_count,
        coalesce(sum(list_sum(gaps)), 0)::BIGINT AS missing_cells
    FROM (SELECT [*COLUMNS(*)] AS gaps FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM "{stage}"))"""
    for stage_no, stage in enumerate(["raw", "typed", "filled", "complete", "distinct"])
]

CLEANING_AUDIT = f"""
WITH {_CLEANING_STAGES}
SELECT *, coalesce(lag(row_count) OVER (ORDER BY stage_no) - row_count, 0) AS rows_removed
FROM ({" UNION ALL ".join(_STAGE_COUNT_QUERIES)})
"""

_CARD_IMPUTATION_EXPRS = [
    f"coalesce({shared.nan_to_null(name)}, median({shared.nan_to_null(name)}) OVER ()) AS {name}"
    for name in _CARD_NUMERIC_COLUMNS
]

CLEAN_CARD_TRANSACTIONS = f"""
SELECT DISTINCT * FROM (
    SELECT card_txn_id, {", ".join(_CARD_IMPUTATION_EXPRS)},
        coalesce(class, floor(median(class) OVER ())::INT) AS class
    FROM card_transactions)
WHERE COLUMNS(*) IS NOT NULL
"""

IP_RANGE_AUDIT = """
WITH starts AS (
    SELECT lower_bound_ip_address,
        lead(lower_bound_ip_address) OVER (ORDER BY lower_bound_ip_address) AS next_start
    FROM (SELECT DISTINCT lower_bound_ip_address FROM ip_ranges)),
judged AS (
    SELECT *, CASE
        WHEN 1 < row_number() OVER (
            PARTITION BY lower_bound_ip_address
            ORDER BY upper_bound_ip_address DESC, country DESC NULLS LAST) THEN 'shadowed'
        WHEN upper_bound_ip_address < lower_bound_ip_address THEN 'inverted'
        WHEN next_start <= upper_bound_ip_address THEN 'cut'
        ELSE 'ok' END AS status
    FROM (SELECT *, count(*) AS copies FROM ip_ranges GROUP BY ALL)
    JOIN starts USING (lower_bound_ip_address))
SELECT * EXCLUDE (next_start),
    CASE status WHEN 'cut' THEN next_start - 1 WHEN 'ok' THEN upper_bound_ip_address END
        AS effective_upper
FROM judged
"""
