"""DuckDB SQL reference queries for the sensor jobs."""

from weirline.plans.records_sql import BASE_CTES

HIGH_PH_EPISODES = f"""{BASE_CTES}, numbered AS (
    SELECT *, count(*) FILTER (measuring <= 7) OVER in_time AS run,
        lead(date_measuring) OVER in_time AS next_at
    FROM readings WHERE type_measuring = 'pH'
    WINDOW in_time AS (PARTITION BY code ORDER BY date_measuring, reading_id)
)
SELECT first(reading_id ORDER BY date_measuring, reading_id) AS first_reading_id, code,
    min(date_measuring) AS started_at, max(date_measuring) AS ended_at, count(*) AS readings,
    max(measuring) AS peak, last(next_at ORDER BY date_measuring, reading_id) AS recovered_at
FROM numbered WHERE measuring > 7 GROUP BY code, run
"""

STUCK_SENSORS = f"""{BASE_CTES}, numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY code, type_measuring ORDER BY date_measuring, reading_id)
        - row_number() OVER (
            PARTITION BY code, type_measuring, measuring ORDER BY date_measuring, reading_id) AS run
    FROM readings
)
SELECT first(reading_id ORDER BY date_measuring, reading_id) AS first_reading_id,
    code, type_measuring, measuring, min(date_measuring) AS started_at,
    max(date_measuring) AS ended_at, count(*) AS readings
FROM numbered GROUP BY code, type_measuring, measuring, run HAVING count(*) >= 6
"""

HIGH_PH_FLOW_ASOF = f"""{BASE_CTES}
SELECT p.reading_id, p.code, p.date_measuring, p.measuring AS ph, q.reading_id AS flow_reading_id,
    q.date_measuring AS flow_measured_at, q.measuring AS flow
FROM readings AS p
LEFT JOIN flow_readings AS q ON q.code = p.code
    AND q.date_measuring BETWEEN p.date_measuring - INTERVAL 6 HOUR AND p.date_measuring
WHERE p.type_measuring = 'pH' AND p.measuring > 7
QUALIFY row_number() OVER (
    PARTITION BY p.reading_id ORDER BY q.date_measuring DESC, q.reading_id DESC) = 1
"""

REPORTING_GAPS = f"""{BASE_CTES}, gaps AS (
    SELECT code, type_measuring, date_measuring AS gap_start,
        lead(date_measuring) OVER (PARTITION BY code, type_measuring ORDER BY date_measuring)
            AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM (SELECT DISTINCT code, type_measuring, date_measuring FROM readings)
)
SELECT code, type_measuring, gap_start, gap_end,
    quantile_disc(gap_us, 0.5) OVER (PARTITION BY code, type_measuring) AS usual_gap_us
FROM gaps QUALIFY gap_us > 3600000000 AND gap_us > 3 * usual_gap_us
"""

MEASUREMENT_OUTLIERS = f"""{BASE_CTES}, centred AS (
    SELECT *, quantile_disc(measuring, 0.5) OVER sensor AS centre
    FROM readings WINDOW sensor AS (PARTITION BY code, type_measuring)
    QUALIFY count(*) OVER sensor >= 10
)
SELECT *,
    quantile_disc(abs(measuring - centre), 0.5) OVER (PARTITION BY code, type_measuring) AS spread
FROM centred QUALIFY spread > 0 AND abs(measuring - centre) > 4.4478::DOUBLE * spread
"""
