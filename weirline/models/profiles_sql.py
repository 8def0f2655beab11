"""DuckDB SQL for the daily flow profiles used in clustering."""

from weirline.plans.records_sql import BASE_CTES

_SHARES = ", ".join(
    f"max(flow) FILTER (slot = {n}) / sum(flow) AS share_{n}" for n in range(6)
)

FLOW_PROFILES = f"""{BASE_CTES}, slots AS (
    SELECT code, hour(date_measuring) // 4 AS slot, quantile_disc(measuring, 0.5) AS flow
    FROM flow_readings GROUP BY ALL
)
SELECT code, {_SHARES} FROM slots GROUP BY code HAVING count(*) = 6 AND min(flow) > 0
"""
