"""DuckDB reference queries for the balance jobs."""

from weirline.plans.records_sql import BASE_CTES, balance_columns_sql

_RUNNING_BALANCE = balance_columns_sql(
    "count(cut) OVER so_far", "sum(cut) OVER so_far", "max(ms) OVER so_far"
)

FLOW_BALANCE = f"{BASE_CTES} FROM flow_balances"

BALANCE_BY_TYPE = f"""{BASE_CTES}
SELECT record_key AS code, type_measuring, {balance_columns_sql()}
FROM measurements AS m
WHERE record_key IS NOT NULL AND type_measuring IS NOT NULL AND m.measuring IS NOT NULL
    AND ms IS NOT NULL
GROUP BY record_key, type_measuring
"""

FLOW_BALANCE_DEDUPLICATED = f"""{BASE_CTES}
SELECT code, {balance_columns_sql()}, sum(copies - 1)::BIGINT AS repeats_removed
FROM (SELECT code, payload, cut, ms, count(*) AS copies FROM keyed_flow GROUP BY ALL)
GROUP BY code
"""

FLOW_BALANCE_CHANGELOG = f"""{BASE_CTES}
SELECT log_offset, code, {_RUNNING_BALANCE}
FROM keyed_flow WINDOW so_far AS (PARTITION BY code ORDER BY log_offset)
"""

BALANCE_DAILY_SNAPSHOTS = f"""{BASE_CTES}
SELECT DISTINCT code, received_at::DATE AS received_on,
    count(*) OVER (PARTITION BY code, received_at::DATE) AS day_records, {_RUNNING_BALANCE}
FROM keyed_flow WINDOW so_far AS (PARTITION BY code ORDER BY received_at::DATE)
"""

BALANCE_LATEST = f"{BASE_CTES} FROM latest_balances"

ENRICHED_BALANCE = f"""{BASE_CTES}
SELECT code, count, measuring, date_measuring, lat, lon
FROM flow_balances JOIN positions USING (code)
"""

ENRICHED_CHANGELOG = f"""{BASE_CTES}, updates AS (
    SELECT 'flow' AS side, log_offset, code, received_at, cut, ms FROM keyed_flow
    UNION ALL BY NAME
    SELECT 'registry' AS side, log_offset, code, received_at FROM registry
), replayed AS (
    SELECT side, log_offset, code, {_RUNNING_BALANCE},
        max(log_offset) FILTER (side = 'registry') OVER so_far AS registry_offset
    FROM updates WINDOW so_far AS (PARTITION BY code ORDER BY received_at, side DESC, log_offset)
)
SELECT replayed.* EXCLUDE (registry_offset), latitude AS lat, longitude AS lon
FROM replayed JOIN registry ON registry.log_offset = registry_offset
WHERE measuring IS NOT NULL
"""
