"""DuckDB reference queries for the audit jobs."""

from weirline.plans.records_sql import BASE_CTES, wrap_int32_sql

JOIN_COVERAGE = f"""{BASE_CTES}
SELECT code, 'unregistered' AS status, count(*) AS flow_records, 0::BIGINT AS registry_records
FROM keyed_flow ANTI JOIN registry USING (code) GROUP BY code
UNION ALL
SELECT code, 'no_flow', 0, count(*) FROM registry ANTI JOIN keyed_flow USING (code) GROUP BY code
"""

BALANCE_PRECISION_AUDIT = f"""{BASE_CTES}
SELECT code, count(*) AS records, count(*) - count(value) AS junk_records,
    count(*) FILTER (trunc(value) <> cut) AS clamped_records,
    sum(cut)::BIGINT AS wide_sum, {wrap_int32_sql("wide_sum")} AS stored_sum,
    wide_sum <> stored_sum AS wrapped,
    coalesce(sum(abs(value - cut)) FILTER (trunc(value) = cut), 0) AS lost_fractions
FROM keyed_flow GROUP BY code
"""

BALANCE_LOG_CONTINUITY = f"""{BASE_CTES}, steps AS (
    SELECT code, count::BIGINT - lag(count) OVER (PARTITION BY code ORDER BY log_offset) AS rise
    FROM usable_balances WHERE count IS NOT NULL
)
SELECT code, count(*) AS records, count(*) FILTER (rise = 1) AS advances,
    count(*) FILTER (rise = 0) AS repeats, count(*) FILTER (rise < 0) AS rewinds,
    count(*) FILTER (rise > 1) AS skips,
    coalesce(sum(rise - 1) FILTER (rise > 1), 0)::BIGINT AS missed_updates
FROM steps GROUP BY code
"""

KEY_CODE_MISMATCH = f"""{BASE_CTES}
SELECT record_key, code, count(*) AS records, count(*) FILTER (type_measuring = 'Q') AS q_records,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM measurements WHERE is_object AND record_key IS DISTINCT FROM code GROUP BY ALL
"""

LABEL_CENSUS = f"""{BASE_CTES}
SELECT type_measuring, count(*) AS records, count(DISTINCT record_key) AS stations,
    count(*) FILTER (value > 7) AS above_seven,
    nullif(CASE lower(trim(type_measuring, ' ')) WHEN 'q' THEN 'Q' WHEN 'ph' THEN 'pH' END,
        type_measuring) AS resembles
FROM measurements WHERE is_object GROUP BY type_measuring
"""

PAYLOAD_FIELD_CENSUS = f"""{BASE_CTES}, objects AS (
    SELECT 'measurement_log' AS source_log, log_offset, object FROM measurements
    UNION ALL SELECT 'registry_log', log_offset, object FROM registry_messages
    UNION ALL SELECT 'balance_log', log_offset, object FROM balance_records
), fields AS (
    SELECT source_log, log_offset, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects
)
SELECT source_log, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind) ELSE 'number'
    END AS json_kind,
    count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM fields GROUP BY ALL
"""

LATE_ARRIVALS = f"""{BASE_CTES}, timed AS (
    SELECT record_key, floor(epoch_us(received_at) / 1000)::BIGINT - ms AS delay,
        max(ms) OVER (PARTITION BY record_key ORDER BY log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms AS behind
    FROM measurements WHERE record_key IS NOT NULL AND ms IS NOT NULL
)
SELECT record_key AS code, count(*) AS records, count(*) FILTER (behind > 0) AS out_of_order,
    greatest(max(behind), 0) AS max_behind_ms, count(*) FILTER (delay > 3600000) AS over_an_hour,
    max(delay) AS max_delay_ms
FROM timed GROUP BY record_key
"""
