"""DuckDB SQL reference queries for the first run of each incremental load."""

from weirline.plans.records_sql import (
    BASE_CTES,
    balance_columns_sql,
    parse_epoch_ms_sql,
)

BALANCE_MERGE = f"""{BASE_CTES}, parts AS (
    SELECT code, coalesce(count, 0) AS records, coalesce(measuring, 0) AS cut,
        {parse_epoch_ms_sql("date_measuring")} AS ms, true AS opens
    FROM latest_balances
    UNION ALL
    SELECT code, 1, cut, ms, false FROM keyed_flow
)
SELECT code, {balance_columns_sql(count="sum(records)")},
    CASE WHEN bool_and(opens) THEN 'kept' WHEN bool_or(opens) THEN 'updated' ELSE 'inserted'
    END AS outcome
FROM parts GROUP BY code
"""

REGISTRY_MERGE = f"""{BASE_CTES}, offers AS (
    SELECT date_trunc('month', received_at)::DATE AS load_month, code, max(log_offset) AS offered
    FROM registry GROUP BY ALL
), loads AS (
    SELECT *, (SELECT max(offered) FROM offers AS earlier
        WHERE earlier.code = offers.code AND earlier.load_month < offers.load_month) AS held
    FROM offers
)
SELECT load_month, loads.code,
    CASE WHEN held IS NULL THEN 'inserted' WHEN held > offered THEN 'stale'
        WHEN [was.latitude, was.longitude] IS DISTINCT FROM [now.latitude, now.longitude]
        THEN 'updated' ELSE 'unchanged' END AS outcome,
    now.log_offset, now.latitude, now.longitude
FROM loads
JOIN registry AS now ON now.log_offset = greatest(offered, held)
LEFT JOIN registry AS was ON was.log_offset = held
"""

MEASUREMENT_LANDING = f"""{BASE_CTES}
SELECT epoch_ms(ms)::DATE AS measured_on, type_measuring, count(*) AS records,
    count(DISTINCT record_key) AS stations, min(value) AS min_value, max(value) AS max_value
FROM measurements
WHERE record_key IS NOT NULL AND type_measuring IS NOT NULL AND value IS NOT NULL AND ms IS NOT NULL
GROUP BY ALL
"""
