"""Expected final contents of the feeds, in DuckDB SQL."""

from weirline.plans.records_sql import BASE_CTES

FLOW_FEED = f"{BASE_CTES} SELECT log_offset, record_key, payload FROM flow"

HIGH_PH_FEED = f"{BASE_CTES} SELECT log_offset, record_key, payload FROM high_ph"

# The feed also stores the offset of the first duplicate to arrive, which SQL cannot determine.
DISTINCT_MESSAGES = """
SELECT DISTINCT record_key, payload FROM measurement_log WHERE payload IS NOT NULL
"""
