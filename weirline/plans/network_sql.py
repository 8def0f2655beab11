"""DuckDB SQL reference queries for the network jobs, using brute-force pairwise station comparison."""

from weirline.plans.records_sql import BASE_CTES

_DISTANCES_CTE = """distances AS (
    SELECT a.code, b.code AS neighbour,
        2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)))
            AS distance_m
    FROM located AS a JOIN located AS b ON a.code <> b.code AND abs(a.lat - b.lat) < 0.1
    WHERE distance_m <= 10000
)"""

BALANCE_MAP_GRID = f"""{BASE_CTES}
SELECT floor(4 * lat)::INT AS cell_row, floor(4 * lon)::INT AS cell_col, count(*) AS stations,
    sum(count)::BIGINT AS records, sum(measuring)::BIGINT AS measuring
FROM flow_balances JOIN located USING (code) GROUP BY ALL
"""

NEAREST_STATIONS = f"""{BASE_CTES}, {_DISTANCES_CTE}
SELECT code,
    (row_number() OVER (PARTITION BY code ORDER BY round(distance_m, 3), neighbour))::INT AS place,
    neighbour, distance_m
FROM distances QUALIFY place <= 3
"""

STATION_CLUSTERS = f"""{BASE_CTES}, {_DISTANCES_CTE}, connected AS (
    SELECT code, code AS other FROM located
    UNION
    SELECT connected.code, neighbour FROM connected
    JOIN distances ON distances.code = other AND distance_m <= 5000
)
SELECT code, min(other) AS cluster_code, count(*) AS cluster_size FROM connected GROUP BY code
"""

HIGH_PH_AREAS = f"""{BASE_CTES}, {_DISTANCES_CTE}, affected AS MATERIALIZED (
    SELECT DISTINCT epoch_ms(ms)::DATE AS measured_on, located.code
    FROM high_ph JOIN located ON located.code = record_key WHERE ms IS NOT NULL
), connected AS (
    SELECT measured_on, code, code AS other FROM affected
    UNION
    SELECT c.measured_on, c.code, neighbour FROM connected AS c
    JOIN distances ON distances.code = other
    JOIN affected ON affected.code = neighbour AND affected.measured_on = c.measured_on
)
SELECT measured_on, code, min(other) AS area_code, count(*) AS area_stations
FROM connected GROUP BY ALL
"""

NEIGHBOUR_FLOW_CORRELATION = f"""{BASE_CTES}, {_DISTANCES_CTE}, days AS (
    SELECT code, date_measuring::DATE AS day,
        if(min(measuring) = max(measuring), min(measuring), avg(measuring)) AS flow
    FROM flow_readings GROUP BY ALL
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS common_days,
    CASE WHEN min(a.flow) < max(a.flow) AND min(b.flow) < max(b.flow) THEN corr(a.flow, b.flow)
    END AS correlation
FROM distances JOIN days AS a USING (code) JOIN days AS b ON b.code = neighbour AND b.day = a.day
WHERE a.code < b.code AND distance_m <= 5000
GROUP BY ALL HAVING count(*) >= 7
"""
