"""Expected final results of the alerting streams, in DuckDB SQL."""

from weirline.plans.records_sql import BASE_CTES

HIGH_PH_ALERTS = f"""{BASE_CTES}
SELECT log_offset, record_key AS code, value AS ph, date_measuring,
    registry_offset IS NOT NULL AS registered, lat, lon
FROM high_ph LEFT JOIN positions ON positions.code = record_key
"""

HIGH_PH_SESSIONS = f"""{BASE_CTES}, marked AS (
    SELECT record_key AS code, ms, value,
        ms - lag(ms) OVER (PARTITION BY record_key ORDER BY ms) > 21600000 AS opens
    FROM high_ph WHERE record_key IS NOT NULL AND ms IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY code ORDER BY ms) AS session FROM marked
)
SELECT code, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at, count(*) AS records,
    max(value) AS peak
FROM numbered GROUP BY code, session
"""

SILENT_STATIONS = f"""{BASE_CTES}, heard AS (
    SELECT record_key AS code, max(epoch_us(received_at)) AS heard_us,
        max(max(epoch_us(received_at))) OVER () - heard_us AS silence_us
    FROM measurement_log GROUP BY record_key
)
SELECT code, make_timestamp(heard_us) AS last_heard_at, silence_us // 1000000 AS silent_seconds
FROM positions LEFT JOIN heard USING (code) WHERE coalesce(silence_us > 86400000000, true)
"""
