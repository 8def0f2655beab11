"""Expected final results of the changelog streams, in DuckDB SQL. They match the batch jobs."""

from weirline.plans import balances_sql

BALANCE_CHANGELOG = balances_sql.FLOW_BALANCE_CHANGELOG

ENRICHED_UPDATES = balances_sql.ENRICHED_CHANGELOG
