"""DuckDB SQL queries for the station application's final results."""

from weirline.plans import balances_sql
from weirline.plans.records_sql import BASE_CTES

ENRICHED_BALANCES = balances_sql.ENRICHED_BALANCE

STAGE_TOTALS = f"""{BASE_CTES}
SELECT (SELECT count(*) FROM measurement_log) AS measurements_read,
    (SELECT count(*) FROM flow) AS flow_records,
    (SELECT count(*) FROM high_ph) AS high_ph_records,
    (SELECT count(*) FROM flow WHERE record_key IS NULL) AS unkeyed_flow_records,
    (SELECT count(*) FROM registry_log) AS registry_read,
    (SELECT count(*) FROM registry) AS registry_accepted,
    (SELECT count(*) FROM flow_balances JOIN positions USING (code)) AS enriched_stations
"""
