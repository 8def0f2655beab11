"""DuckDB SQL reference queries for the registry jobs."""

from weirline.plans.records_sql import BASE_CTES, parse_decimal_sql

REGISTRY_LATEST = f"""{BASE_CTES}
SELECT code, lat AS latitude, lon AS longitude, registry_offset AS log_offset FROM positions
"""

REGISTRY_LOCATION_CHECK = f"""{BASE_CTES}
SELECT code,
    CASE WHEN p.lat IS NULL OR p.lon IS NULL THEN 'missing'
        WHEN {parse_decimal_sql("p.lat")} IS NULL OR {parse_decimal_sql("p.lon")} IS NULL THEN 'not_numeric'
        WHEN located.lat IS NULL THEN 'out_of_range' ELSE 'ok' END AS status,
    located.lat, located.lon
FROM positions AS p LEFT JOIN located USING (code)
"""

REGISTRY_HISTORY = f"""{BASE_CTES}, first_records AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY code) AS size
    FROM registry WINDOW in_order AS (PARTITION BY code ORDER BY log_offset)
    QUALIFY [latitude, longitude] IS DISTINCT FROM lag([latitude, longitude]) OVER in_order
)
SELECT code, row_number() OVER in_order AS version_no, latitude, longitude,
    log_offset AS from_offset, lead(log_offset) OVER in_order AS to_offset,
    received_at AS first_received_at,
    coalesce(lead(place) OVER in_order, size + 1) - place AS records
FROM first_records WINDOW in_order AS (PARTITION BY code ORDER BY log_offset)
"""

HIGH_PH_LOCATION_ASOF = f"""{BASE_CTES}, alerts AS (
    SELECT a.log_offset, a.record_key AS code, a.value AS ph, max(r.log_offset) AS registry_offset
    FROM high_ph AS a
    LEFT JOIN registry AS r ON r.code = a.record_key AND r.received_at <= a.received_at
    GROUP BY ALL
)
SELECT alerts.*, latitude AS lat, longitude AS lon
FROM alerts LEFT JOIN registry ON registry.log_offset = registry_offset
"""
