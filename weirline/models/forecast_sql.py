"""DuckDB SQL for the readings to forecast and the median baseline the forecast must outperform."""

from weirline.plans.records_sql import BASE_CTES

FORECAST_READINGS = f"""{BASE_CTES}
SELECT reading_id, code, date_measuring, measuring AS actual FROM flow_readings
QUALIFY date_measuring >= '2024-03-04'
    AND count(*) FILTER (date_measuring < '2024-03-04') OVER (PARTITION BY code) >= 20
"""

PAST_MEDIANS = f"""{BASE_CTES}
SELECT code, median(measuring) FROM flow_readings WHERE date_measuring < '2024-03-04' GROUP BY code
"""
