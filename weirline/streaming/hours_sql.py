"""Expected final results of the hourly streams, in DuckDB SQL."""

from weirline.plans.records_sql import BASE_CTES

_HOUR_START = "date_trunc('hour', epoch_ms(ms))"
_FLOW_HOURS = f"""
SELECT code, {_HOUR_START} AS hour_start, count(*) AS records, sum(cut)::BIGINT AS total,
    max(coalesce(value, 0)) AS peak
FROM keyed_flow"""

FLOW_HOURS = f"{BASE_CTES} {_FLOW_HOURS} GROUP BY ALL"

HIGH_PH_FLOW_HOURS = f"""{BASE_CTES}, alert_hours AS (
    SELECT record_key AS code, {_HOUR_START} AS hour_start, count(*) AS high_ph_records,
        max(value) AS peak_ph
    FROM high_ph GROUP BY ALL
)
SELECT alert_hours.*, records AS flow_records, total AS flow_total
FROM alert_hours JOIN ({_FLOW_HOURS} GROUP BY ALL) USING (code, hour_start)
"""

CLOSED_FLOW_HOURS = f"""{BASE_CTES}, votes AS (
    SELECT code, date_trunc('hour', received_at) AS hour, min(log_offset) AS log_offset,
        min(log_offset) = min(min(log_offset)) OVER (PARTITION BY code) AS is_debut
    FROM keyed_flow GROUP BY code, hour
), ticks AS (
    SELECT log_offset, hour FROM votes
    QUALIFY 100 * count(*) OVER (PARTITION BY hour ORDER BY log_offset)
        >= greatest(300, 5 * count(*) FILTER (is_debut) OVER (ORDER BY log_offset))
), clocks AS (
    SELECT log_offset, max(hour) OVER (ORDER BY log_offset) AS clock
    FROM keyed_flow LEFT JOIN ticks USING (log_offset)
) {_FLOW_HOURS} JOIN clocks USING (log_offset)
WHERE {_HOUR_START} + INTERVAL 3 HOUR > greatest(received_at, clock)
    AND {_HOUR_START} <= least(received_at + INTERVAL 2 HOUR, clock + INTERVAL 7 DAY)
    AND {_HOUR_START} + INTERVAL 3 HOUR <= (SELECT max(hour) FROM ticks)
GROUP BY ALL
"""
