"""DuckDB SQL reference query for the station application's rebuild report."""

from weirline.plans.records_sql import BASE_CTES

STATION_APP_REBUILD = f"""{BASE_CTES}
SELECT 'flow_feed' AS output_name, count(*) AS records, count(DISTINCT record_key) AS stations
FROM flow
UNION ALL SELECT 'high_ph_feed', count(*), count(DISTINCT record_key) FROM high_ph
UNION ALL SELECT 'balance_changelog', count(*), count(DISTINCT code) FROM keyed_flow
UNION ALL SELECT 'balances', count(*), count(*) FROM flow_balances
UNION ALL SELECT 'registry', count(*), count(*) FROM positions
UNION ALL SELECT 'enriched', count(*), count(*) FROM flow_balances JOIN positions USING (code)
"""
