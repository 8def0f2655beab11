"""DuckDB SQL queries for the final contents of the streaming tables. Most match a batch job's result."""

from weirline.plans import balances_sql, registry_sql
from weirline.plans.records_sql import BASE_CTES

FLOW_BALANCES = balances_sql.FLOW_BALANCE

LATEST_POSITIONS = registry_sql.REGISTRY_LATEST

LATEST_BALANCES = balances_sql.BALANCE_LATEST

LOCATED_LATEST_BALANCES = f"""{BASE_CTES}
SELECT code, count, measuring, date_measuring, lat, lon
FROM latest_balances JOIN positions USING (code)
"""
