"""DuckDB reference queries for the topic dump reports."""

from weirline.plans.records_sql import IS_OBJECT, parse_decimal_sql, wrap_int32_sql

TOPIC_PARTITION_AUDIT = """
WITH per_key AS (
    SELECT topic, record_key, partition_id, count(*) AS records FROM broker_records GROUP BY ALL
), homes AS (
    SELECT topic, record_key, count(*) AS partitions,
        first(partition_id ORDER BY records DESC, partition_id) AS home
    FROM per_key GROUP BY topic, record_key
), timed AS (
    SELECT *, max(received_at) OVER (PARTITION BY topic, partition_id ORDER BY partition_offset
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM broker_records
)
SELECT topic, partition_id, count(*) AS records, count(*) - count(record_key) AS unkeyed_records,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    count(DISTINCT record_key) AS distinct_keys,
    count(DISTINCT record_key) FILTER (partitions > 1) AS split_keys,
    count(*) FILTER (home <> partition_id) AS stray_records,
    count(*) FILTER (received_at < latest) AS behind_records
FROM timed LEFT JOIN homes USING (topic, record_key) GROUP BY topic, partition_id
"""


def _coordinate_sql(field_name: str) -> str:
    """Build SQL to extract a coordinate, reading numbers from raw text as DuckDB reformats them."""
    return rf"""CASE WHEN json_type(object, '$.location.{field_name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN regexp_extract(object, '"{field_name}"\s*:\s*([-+.\deE]+)', 1)
        ELSE object ->> '$.location.{field_name}' END"""


ENRICHED_DAILY_INCREMENTS = f"""
WITH turns AS (
    SELECT *, CASE WHEN {IS_OBJECT} THEN payload END AS object,
        max(received_at) OVER (PARTITION BY partition_id ORDER BY partition_offset) AS turn
    FROM broker_records WHERE topic = 'enriched'
), fields AS (
    SELECT payload, make_timestamp(epoch_us(received_at))::DATE AS received_on,
        row_number() OVER (ORDER BY turn, partition_id, partition_offset, record_id) AS place,
        object ->> 'code' AS code, {_coordinate_sql("lat")} AS lat, {_coordinate_sql("lon")} AS lon,
        TRY_CAST(trunc({parse_decimal_sql("(object ->> 'count')")}) AS INT)::BIGINT AS count,
        TRY_CAST(trunc({parse_decimal_sql("(object ->> 'measuring')")}) AS INT)::BIGINT AS measuring
    FROM turns
    WHERE json_keys(object) <@ ['code', 'count', 'measuring', 'date_measuring', 'location']
        AND coalesce(json_type(object, '$.location'), 'NULL') IN ('NULL', 'OBJECT')
        AND coalesce(json_keys(object, '$.location'), []) <@ ['lat', 'lon']
), messages AS (
    FROM fields WHERE code IS NOT NULL AND count IS NOT NULL AND measuring IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY payload)
), steps AS (
    SELECT *, count - lag(count) OVER in_order AS rise,
        measuring - lag(measuring) OVER in_order AS change
    FROM messages WINDOW in_order AS (PARTITION BY code ORDER BY place)
)
SELECT code, received_on, count(*) AS messages,
    coalesce(sum(rise) FILTER (rise > 0), 0)::BIGINT AS added_count,
    coalesce(sum({wrap_int32_sql("change")}) FILTER (rise > 0), 0)::BIGINT AS added_measuring,
    arg_max_null(lat, place) AS lat, arg_max_null(lon, place) AS lon
FROM steps GROUP BY code, received_on
"""
