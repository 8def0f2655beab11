"""DuckDB SQL reference queries for the message jobs."""

from weirline.plans.records_sql import BASE_CTES, format_instant_sql

MEASUREMENT_DECODE = f"""{BASE_CTES}
SELECT log_offset, record_key, code, type_measuring,
    CASE WHEN measuring IS NOT NULL THEN coalesce(value, 0) END AS value_double,
    CASE WHEN measuring IS NOT NULL THEN cut END AS value_int,
    ms AS epoch_ms, {format_instant_sql("ms")} AS instant_text
FROM measurements WHERE is_object
"""

REGISTRY_DECODE = f"""{BASE_CTES}
SELECT log_offset, record_key,
    CASE WHEN payload IS NULL THEN 'null' WHEN is_object THEN 'ok' ELSE 'malformed' END AS status,
    code, latitude, longitude
FROM registry_messages
"""

BALANCE_DECODE = f"""{BASE_CTES}
SELECT log_offset,
    CASE WHEN payload IS NULL THEN 'null' WHEN is_object AND fits THEN 'ok' ELSE 'malformed'
    END AS status,
    CASE WHEN fits THEN code END AS code, CASE WHEN fits THEN cut_count END AS count,
    CASE WHEN fits THEN cut_sum END AS measuring,
    CASE WHEN fits THEN date_measuring END AS date_measuring
FROM balance_records
"""

RECORD_QUARANTINE = f"""{BASE_CTES}, checked AS (
    SELECT 'measurement_log' AS source_log, log_offset, record_key, payload, is_object,
        CASE WHEN type_measuring IN ('Q', 'pH') AND measuring IS NULL THEN 'missing_measuring'
            WHEN type_measuring = 'Q' AND ms IS NULL THEN 'bad_date' END AS fault
    FROM measurements
    UNION ALL
    SELECT 'registry_log', log_offset, record_key, payload, is_object,
        CASE WHEN code IS NULL THEN 'missing_code' END
    FROM registry_messages
    UNION ALL
    SELECT 'balance_log', log_offset, record_key, payload, is_object,
        CASE WHEN code IS NULL THEN 'missing_code' WHEN NOT fits THEN 'bad_number' END
    FROM balance_records
)
SELECT source_log, log_offset, record_key, payload,
    CASE WHEN payload IS NULL THEN 'null_payload' WHEN is_object THEN fault ELSE 'malformed'
    END AS reason
FROM checked WHERE reason IS NOT NULL
"""

MEASUREMENT_SPLIT = f"""{BASE_CTES}
SELECT log_offset, 'flow' AS feed, record_key, payload FROM flow
UNION ALL
SELECT log_offset, 'high_ph', record_key, payload FROM high_ph
"""

BALANCE_MESSAGES = f"""{BASE_CTES}
SELECT code AS record_key, to_json(flow_balances)::VARCHAR AS payload FROM flow_balances
"""

ENRICHED_MESSAGES = f"""{BASE_CTES}
SELECT code AS record_key,
    '{{' || concat_ws(',', '"code":' || to_json(code), '"count":' || count,
        '"measuring":' || measuring, '"date_measuring":' || to_json(date_measuring),
        '"location":' || json_object('lat', lat, 'lon', lon)) || '}}' AS payload
FROM latest_balances JOIN positions USING (code)
"""
