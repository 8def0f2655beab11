"""DuckDB reference query for the backfill. Payloads are omitted as number formatting can differ."""

from weirline.plans.records_sql import BASE_CTES

BACKFILLED_READINGS = rf"""{BASE_CTES}
SELECT reading_id, code AS record_key,
    row_number() OVER (PARTITION BY code ORDER BY readings.date_measuring, reading_id) AS place,
    regexp_replace(strftime(date_measuring, '%Y-%m-%dT%H:%M:%S.%fZ'), '(\.000)?000Z', 'Z')
        AS date_measuring,
    type_measuring, measuring
FROM readings
"""
