"""DuckDB SQL reference queries for the history jobs."""

from weirline.plans.records_sql import BASE_CTES
from weirline.schemas import QUANTITIES

_LABELS = ", ".join(f"'{label}'" for label in QUANTITIES)
_QUANTITIES = ", ".join(
    f"max(measuring) FILTER (type_measuring = '{label}') AS {quantity}"
    for label, quantity in QUANTITIES.items()
)

_FLOW_INTERVALS_CTE = """instants AS (
    SELECT code, date_measuring, arg_max(measuring, reading_id) AS v0
    FROM flow_readings GROUP BY ALL
), stretches AS (
    SELECT code, date_measuring AS since, lead(date_measuring) OVER in_time AS until,
        epoch_us(since) AS t0, epoch_us(until) AS t1, v0, lead(v0) OVER in_time AS v1
    FROM instants WINDOW in_time AS (PARTITION BY code ORDER BY date_measuring)
    QUALIFY until <= since + INTERVAL 12 HOUR
)"""

MEASUREMENT_DAILY_ROLLUP = f"""{BASE_CTES}
SELECT date_measuring::DATE AS measured_on, type_measuring, code, count(*) AS readings,
    min(measuring) AS min_value, max(measuring) AS max_value, avg(measuring) AS mean_value,
    stddev_samp(measuring) AS stddev_value
FROM readings GROUP BY measured_on, type_measuring, ROLLUP (code)
"""

STATION_LATEST_READINGS = f"""{BASE_CTES}, newest AS (
    FROM readings WHERE type_measuring IN ({_LABELS})
    QUALIFY row_number() OVER (
        PARTITION BY code, type_measuring ORDER BY date_measuring DESC, reading_id DESC) = 1
)
SELECT code, {_QUANTITIES}, max(date_measuring) AS last_measured_at FROM newest GROUP BY code
"""

TOP_FLOW_STATIONS = f"""{BASE_CTES}, peaks AS (
    SELECT date_measuring::DATE AS measured_on, code, measuring AS peak_flow,
        date_measuring AS peak_at
    FROM flow_readings
    QUALIFY row_number() OVER (PARTITION BY measured_on, code ORDER BY peak_flow DESC, peak_at) = 1
)
SELECT measured_on,
    (row_number() OVER (PARTITION BY measured_on ORDER BY peak_flow DESC, code))::INT AS place,
    code, peak_flow, peak_at, lat, lon
FROM peaks LEFT JOIN positions USING (code) QUALIFY place <= 10
"""

FLOW_DAILY_VOLUME = f"""{BASE_CTES}, {_FLOW_INTERVALS_CTE}, pieces AS (
    SELECT *, greatest(t0, epoch_us(measured_on)) - t0 AS head,
        least(t1, epoch_us(measured_on + 1)) - t0 AS tail
    FROM (
        SELECT *, unnest(list_distinct([since::DATE, until::DATE])) AS measured_on FROM stretches)
)
SELECT code, measured_on, sum(tail - head) / 1e6 AS covered_seconds,
    sum((v0 + (v1 - v0) * (head + tail) / 2 / (t1 - t0)) * (tail - head) / 1e6) AS volume_litres
FROM pieces WHERE tail > head GROUP BY ALL
"""

FLOW_HOURLY_RESAMPLE = f"""{BASE_CTES}, {_FLOW_INTERVALS_CTE}, hours AS (
    SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_at
    FROM stretches
)
SELECT code, hour_at, v0 + (v1 - v0) * (epoch_us(hour_at) - t0) / (t1 - t0) AS flow,
    true AS interpolated
FROM hours WHERE hour_at > since
UNION ALL
SELECT code, date_measuring, v0, false FROM instants
WHERE date_measuring = date_trunc('hour', date_measuring)
"""

FLOW_MOVING_AVERAGE = f"""{BASE_CTES}
SELECT reading_id, code, date_measuring, count(*) OVER last_day AS window_readings,
    avg(measuring) OVER last_day AS mean_flow
FROM flow_readings
WINDOW last_day AS (PARTITION BY code ORDER BY epoch_us(date_measuring) RANGE 86399999999 PRECEDING)
"""
