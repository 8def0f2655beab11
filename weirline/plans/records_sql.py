"""DuckDB SQL expressions and CTEs for decoding records, shared by all reference queries."""

_INSTANT_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z"
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject those outside strings.
IS_OBJECT = r"""coalesce(
    json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'), false)"""


def parse_decimal_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') THEN trim({expr})::DOUBLE END"


def parse_epoch_ms_sql(expr: str) -> str:
    timestamp = f"TRY_CAST(left({expr}, 19) AS TIMESTAMP)"
    millis = rf"rpad(regexp_extract({expr}, '\.(\d+)', 1), 3, '0')::INT"
    is_instant = f"regexp_full_match({expr}, '{_INSTANT_PATTERN}')"
    return f"CASE WHEN {is_instant} THEN epoch_ms({timestamp}) + {millis} END"


def format_instant_sql(millis: str) -> str:
    return (
        f"replace(strftime(epoch_ms({millis}), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')"
    )


def clamp_int32_sql(expr: str) -> str:
    return f"trunc(least(greatest({expr}, -2147483648), 2147483647))::INT"


def wrap_int32_sql(expr: str) -> str:
    return f"(((({expr})::HUGEINT + 2147483648) & 4294967295) - 2147483648)::INT"


def balance_columns_sql(
    count: str = "count(*)", total: str = "sum(cut)", latest_ms: str = "max(ms)"
) -> str:
    """Return the SQL select list for a balance's three published columns."""
    return f"""{wrap_int32_sql(count)} AS count, {wrap_int32_sql(total)} AS measuring,
        {format_instant_sql(f"greatest({latest_ms}, 0)")} AS date_measuring"""


def _parse_messages_sql(table_name: str, *fields: str) -> str:
    return f"""
    SELECT log_offset, record_key, payload, make_timestamp(epoch_us(received_at)) AS received_at,
        {IS_OBJECT} AS is_object, CASE WHEN is_object THEN payload END AS object,
        {", ".join(f"object ->> '{name}' AS {name}" for name in fields)}
    FROM {table_name}"""


BASE_CTES = f"""
WITH RECURSIVE measurements AS (
    SELECT *, {parse_decimal_sql("measuring")} AS value, {clamp_int32_sql("coalesce(value, 0)")} AS cut,
        {parse_epoch_ms_sql("date_measuring")} AS ms
    FROM ({_parse_messages_sql("measurement_log", "code", "date_measuring", "type_measuring", "measuring")})
), flow AS (
    FROM measurements WHERE type_measuring = 'Q' AND measuring IS NOT NULL AND ms IS NOT NULL
), high_ph AS (
    FROM measurements WHERE type_measuring = 'pH' AND value > 7
), keyed_flow AS (
    SELECT record_key AS code, log_offset, payload, received_at, value, cut, ms
    FROM flow WHERE record_key IS NOT NULL
), flow_balances AS (
    SELECT code, {balance_columns_sql()} FROM keyed_flow GROUP BY code
), registry_messages AS ({_parse_messages_sql("registry_log", "code", "latitude", "longitude")}
), registry AS (
    SELECT code, latitude, longitude, log_offset, received_at
    FROM registry_messages WHERE code IS NOT NULL
), positions AS (
    SELECT code, latitude AS lat, longitude AS lon, log_offset AS registry_offset FROM registry
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY code)
), located AS (
    FROM (SELECT code, {parse_decimal_sql("lat")} AS lat, {parse_decimal_sql("lon")} AS lon FROM positions)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), balance_records AS (
    SELECT *, TRY_CAST(trunc({parse_decimal_sql("count")}) AS INT) AS cut_count,
        TRY_CAST(trunc({parse_decimal_sql("measuring")}) AS INT) AS cut_sum,
        (count IS NULL) = (cut_count IS NULL) AND (measuring IS NULL) = (cut_sum IS NULL) AS fits
    FROM ({_parse_messages_sql("balance_log", "code", "count", "measuring", "date_measuring")})
), usable_balances AS (
    SELECT code, cut_count AS count, cut_sum AS measuring, date_measuring, log_offset
    FROM balance_records WHERE code IS NOT NULL AND fits
), latest_balances AS (
    FROM usable_balances QUALIFY log_offset = max(log_offset) OVER (PARTITION BY code)
), readings AS (
    SELECT DISTINCT reading_id, code, type_measuring,
        make_timestamp(epoch_us(date_measuring)) AS date_measuring, measuring
    FROM measurement_history
    WHERE code IS NOT NULL AND type_measuring IS NOT NULL AND date_measuring IS NOT NULL
        AND isfinite(measuring)
), flow_readings AS (
    FROM readings WHERE type_measuring = 'Q'
)"""
