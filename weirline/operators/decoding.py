"""Decode raw log records into typed fields, tagging invalid records with a rejection reason.

The per-message-type decoders keep every record. They add ``source_log``, ``is_object``, the message
fields and ``reason``, and support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    exists,
    format_string,
    from_json,
    json_object_keys,
    lit,
    map_keys,
    struct,
    when,
)

from weirline import schemas
from weirline.frames import evaluate_once, union_by_name
from weirline.functions.instants import SIMPLE_INSTANT_PATTERN, parse_epoch_ms
from weirline.functions.json_patterns import (
    SIMPLE_VALUE_PATTERN,
    is_simple_object,
    might_contain_string,
    quote_numbers,
)
from weirline.functions.json_text import STRICT_OPTIONS, with_text_fields
from weirline.functions.numbers import try_truncate_int32, decimal_value

_BALANCE_NUMBERS = ("count", "measuring")


def decode_measurements(log: DataFrame, *other_fields: str) -> DataFrame:
    """Decode measurements, adding ``value`` and ``epoch_ms`` (null if the text does not parse)."""
    field_names = (*other_fields, *schemas.MEASUREMENT_FIELDS)
    label = col("type_measuring")
    measuring = col("measuring")
    parsed = with_text_fields(log, field_names, numeric=["measuring"])
    timestamped = evaluate_once(
        parsed, "epoch_ms", parse_epoch_ms(col("date_measuring"))
    )
    typed = timestamped.withColumn("value", decimal_value(measuring))
    reason = (
        common_rejection_reason()
        .when(
            label.isin(schemas.FLOW, schemas.PH) & measuring.isNull(),
            "missing_measuring",
        )
        .when((label == schemas.FLOW) & col("epoch_ms").isNull(), "bad_date")
    )
    return _with_reason(typed, schemas.MEASUREMENT_LOG, reason)


def decode_registry(log: DataFrame) -> DataFrame:
    """Decode registry records. Coordinates stay raw strings, as invalid positions still apply."""
    reason = common_rejection_reason().when(col("code").isNull(), "missing_code")
    parsed = with_text_fields(log, schemas.REGISTRY_FIELDS)
    return _with_reason(parsed, schemas.REGISTRY_LOG, reason)


def decode_balances(log: DataFrame) -> DataFrame:
    """Decode balances. ``numbers_fit`` is true if ``count`` and ``measuring`` truncate to int32."""
    reason = (
        common_rejection_reason()
        .when(col("code").isNull(), "missing_code")
        .when(~col("numbers_fit"), "bad_number")
    )
    return _with_reason(_with_balance_fields(log), schemas.BALANCE_LOG, reason)


def decode_enriched(messages: DataFrame) -> DataFrame:
    """Decode enriched messages. Unlike the input logs, they are rejected for unknown fields."""
    options = STRICT_OPTIONS | {"columnNameOfCorruptRecord": "misshapen"}
    quoted_payload = quote_numbers(col("payload"))
    nested = from_json(
        quoted_payload, "location map<string, string>, misshapen string", options
    )
    # Spark returns no keys if a value is nested too deeply, which no known field is.
    field_names = coalesce(json_object_keys("payload"), array(lit("too deep")))
    structure = struct(field_names.alias("names"), nested.alias("nested"))
    parsed = _with_balance_fields(messages)
    parsed = evaluate_once(parsed, "_structure", structure)
    location_map = col("_structure.nested.location")
    reason = (
        common_rejection_reason()
        .when(col("_structure.nested.misshapen").isNotNull(), "malformed")
        .when(
            _has_unknown_fields(col("_structure.names"), schemas.ENRICHED_FIELDS),
            "unknown_field",
        )
        .when(
            _has_unknown_fields(map_keys(location_map), schemas.LOCATION_FIELDS),
            "unknown_field",
        )
        .when(~col("numbers_fit"), "bad_number")
    )
    location = struct(
        *(location_map[name].alias(name) for name in schemas.LOCATION_FIELDS)
    )
    with_location = parsed.withColumn(
        "location", when(location_map.isNotNull(), location)
    )
    return _with_reason(with_location, "enriched_messages", reason).drop("_structure")


def decode_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """Decode and union logs keyed by name. Fields missing from a log are null."""
    decoders = {
        schemas.MEASUREMENT_LOG: decode_measurements,
        schemas.REGISTRY_LOG: decode_registry,
        schemas.BALANCE_LOG: decode_balances,
    }
    return union_by_name(*(decoders[name](log) for name, log in logs.items()))


def is_flow_record() -> Column:
    """Match decoded flow measurements with a value (even non-numeric) and a valid timestamp."""
    return (col("type_measuring") == schemas.FLOW) & col("reason").isNull()


def is_high_ph() -> Column:
    """Match decoded pH measurements above the limit, regardless of date."""
    return (col("type_measuring") == schemas.PH) & (col("value") > schemas.PH_LIMIT)


def is_accepted_from(source_log: str) -> Column:
    return (col("source_log") == source_log) & col("reason").isNull()


def decode_labelled(log: DataFrame, *labels: str) -> DataFrame:
    """Decode only measurements with the given labels. A prefilter avoids parsing most others."""
    candidates = log.filter(might_contain_string(col("payload"), labels))
    return decode_measurements(candidates).filter(col("type_measuring").isin(*labels))


def prefilter_by_label(log: DataFrame, *labels: str) -> DataFrame:
    return log.filter(is_worth_decoding(*labels))


def is_worth_decoding(*labels: str) -> Column:
    """Return a predicate that excludes most valid measurements with none of the given labels.

    Pattern-matching a clearly valid message costs half as much as parsing it.
    """
    payload = col("payload")
    required = {
        "date_measuring": f'"{SIMPLE_INSTANT_PATTERN}"',
        "measuring": SIMPLE_VALUE_PATTERN,
    }
    return (
        payload.isNull()
        | might_contain_string(payload, labels)
        | ~is_simple_object(payload, required)
    )


def flow_records(log: DataFrame) -> DataFrame:
    return decode_labelled(log, schemas.FLOW).filter(is_flow_record())


def decode_high_ph_records(log: DataFrame) -> DataFrame:
    return decode_labelled(log, schemas.PH).filter(is_high_ph())


def by_record_key(measurements: DataFrame) -> DataFrame:
    """Drop rows with a null key and use the key as ``code``. The payload's code is not trusted."""
    key = col("record_key")
    return measurements.filter(key.isNotNull()).withColumn("code", key)


def filter_accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("reason").isNull())


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return rejected records in the quarantine schema."""
    rejected = decoded.filter(col("reason").isNotNull())
    return rejected.select(
        "source_log", "log_offset", "record_key", "payload", "reason"
    )


def get_quarantine_records(logs: dict[str, DataFrame]) -> DataFrame:
    """Return the records to quarantine from logs keyed by name."""
    if schemas.MEASUREMENT_LOG in logs:
        logs = logs | {
            schemas.MEASUREMENT_LOG: prefilter_by_label(logs[schemas.MEASUREMENT_LOG])
        }
    return filter_rejected(decode_logs(logs))


def fail_on_rejected(decoded: DataFrame) -> DataFrame:
    """Fail the job on any rejected record, with an error that identifies the record."""
    error_message = format_string(
        "unusable record in %s at offset %d: %s", "source_log", "log_offset", "reason"
    )
    return decoded.filter(assert_true(col("reason").isNull(), error_message).isNull())


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the payloads of accepted records ahead of a shuffle or write."""
    return decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def common_rejection_reason() -> Column:
    """Return the rejection reasons shared by all message types. Chain ``when`` to add more."""
    return when(col("payload").isNull(), "null_payload").when(
        ~col("is_object"), "malformed"
    )


def _with_reason(parsed: DataFrame, source_log: str, reason: Column) -> DataFrame:
    return parsed.withColumns({"source_log": lit(source_log), "reason": reason})


def _with_balance_fields(messages: DataFrame) -> DataFrame:
    parsed = with_text_fields(
        messages, schemas.BALANCE_FIELDS, numeric=_BALANCE_NUMBERS
    )
    values = struct(
        *(decimal_value(col(name)).alias(name) for name in _BALANCE_NUMBERS)
    )
    truncated = {
        name: try_truncate_int32(col("_values")[name]) for name in _BALANCE_NUMBERS
    }
    count_fits, sum_fits = (
        col(name).isNull() | truncated[name].isNotNull() for name in truncated
    )
    typed = evaluate_once(parsed, "_values", values)
    return typed.withColumns({**truncated, "numbers_fit": count_fits & sum_fits}).drop(
        "_values"
    )


def _has_unknown_fields(field_names: Column, known_fields: Sequence[str]) -> Column:
    return exists(field_names, lambda name: ~name.isin(*known_fields))
