"""DuckDB reference queries for the exact values that the sketches approximate."""

from weirline.plans.records_sql import BASE_CTES

DAILY_VALUES = """
SELECT type_measuring, make_timestamp(epoch_us(date_measuring))::DATE, list(measuring)
FROM measurement_history
WHERE type_measuring IS NOT NULL AND date_measuring IS NOT NULL AND isfinite(measuring)
GROUP BY ALL
"""

ACTIVE_STATIONS = f"""{BASE_CTES}
SELECT DISTINCT received_at::DATE AS received_on, count(*) OVER that_day AS records,
    count(DISTINCT record_key) OVER that_day AS stations_day,
    count(DISTINCT record_key) OVER that_week AS stations_week
FROM measurements WHERE record_key IS NOT NULL
WINDOW that_day AS (PARTITION BY received_at::DATE),
    that_week AS (ORDER BY received_at::DATE RANGE INTERVAL 6 DAY PRECEDING)
"""

RECORDS_PER_STATION = """
SELECT record_key, count(*) FROM measurement_log WHERE record_key IS NOT NULL GROUP BY ALL
"""
