"""Tests for message decoding and encoding. All payloads, including corrupt ones, are synthetic."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, parse_utc, make_measurement, rows, write_tables
from weirline import schemas
from weirline.functions.instants import format_instant_ms, parse_epoch_ms
from weirline.functions.json_text import with_text_fields
from weirline.functions.numbers import decimal_value
from weirline.operators import decoding
from weirline.operators.encoding import encode_enriched
from weirline.plans.audits import payload_field_census
from weirline.plans.messages import load_enriched_messages, record_quarantine
from weirline.sources import stored

SEED_PAYLOADS = [
    '{"code":"A","date_measuring":"2024-02-28T10:00:00.5Z","type_measuring":"Q","measuring":1.50}',
    '{"type_measuring": "pH", "measuring": "7.5", "code": 0.00012, "date_measuring": null}',
    '{"code":1E400,"type_measuring":-0,"measuring":-1e-2,"ok":true,"date_measuring":12}',
    r'{"code":"\u00e9\n\"}","type_measuring":"\u0051","in":{"code":"B","a":[1,{}]}}',
    '{"note":"code","x code":"y","code":": ","_check":"z","measuring":"null","":""}',
    '{"date_measuring":"2023-04-30T23:59:59Z","type_measuring":"Q","measuring":"9","b":1}',
    " {\t} ",
]


class JsonNumber(str):
    """A JSON number stored as its exact source text."""


def parse_strict_object(payload: str) -> dict | None:
    def reject_constant(name):
        raise ValueError(name)

    try:
        value = json.loads(
            payload,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def mutants() -> list[str]:
    rng = random.Random(7)
    tokens = [
        *"{}[]\",:\\'.-+eE0139 \t\n\r\x00\x0c\x1f\x7f/éN",
        "",
        "",
        "NaN",
        "null",
        "{}",
        "},{",
    ]
    payloads = [
        *SEED_PAYLOADS,
        "",
        "[]",
        "1",
        '"x"',
        "{}]",
        "{},{}",
        "\ufeff{}",
        '{},{"_check":"1"}]',
    ]
    while len(payloads) < 20_000:
        payload = rng.choice(SEED_PAYLOADS)
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(payload) + 1)
            payload = (
                payload[:index]
                + rng.choice(tokens)
                + payload[index + rng.randrange(2) :]
            )
        payloads.append(payload)
    return payloads


@pytest.fixture(scope="module")
def mutant_dir(tmp_path_factory, mutants) -> str:
    log = [
        (offset, "A", payload, parse_utc(NOON))
        for offset, payload in enumerate(mutants)
    ]
    return write_tables(tmp_path_factory.mktemp("mutants"), measurement_log=log)


def test_extracted_fields_match_strict_parser(spark, mutants, mutant_dir):
    field_names = ("code", *schemas.MEASUREMENT_FIELDS)
    parsed_df = with_text_fields(stored.measurement_log(spark, mutant_dir), field_names)
    results = rows(parsed_df.select("log_offset", "is_object", *field_names))
    assert len(results) == len(mutants)
    for (_, is_object, *fields), payload in zip(results, mutants):
        expected = parse_strict_object(payload)
        assert is_object == (expected is not None), payload
        for name, field in zip(field_names, fields):
            value = (expected or {}).get(name)
            assert field == value or isinstance(value, bool | list | dict), payload


def test_field_census_matches_strict_parser(spark, mutants, mutant_dir):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    expected = Counter(
        (name, json_types.get(type(value), "null"))
        for payload in mutants
        for name, value in (parse_strict_object(payload) or {}).items()
    )
    field_stats = rows(payload_field_census(spark, mutant_dir))
    assert {
        (name, json_type): count for _, name, json_type, count, *_ in field_stats
    } == expected


def test_prefilters_match_full_decoding(spark, mutant_dir):
    log_df = stored.measurement_log(spark, mutant_dir)
    decoded_df = decoding.decode_measurements(log_df)
    pairs = [
        (decoding.flow_records(log_df), decoded_df.filter(decoding.is_flow_record())),
        (
            decoding.decode_high_ph_records(log_df),
            decoded_df.filter(decoding.is_high_ph()),
        ),
        (
            decoding.get_quarantine_records({schemas.MEASUREMENT_LOG: log_df}),
            decoding.filter_rejected(decoded_df),
        ),
    ]
    for actual_df, expected_df in pairs:
        assert (
            rows(actual_df.select("log_offset"))
            == rows(expected_df.select("log_offset"))
            != []
        )


def test_invalid_calendar_dates_are_quarantined(spark, tmp_path):
    days = [
        f"2023-{month:02}-{day:02}T00:00:00Z"
        for month in range(14)
        for day in range(33)
    ]
    log = [
        make_measurement(offset, "A", 1, date=day) for offset, day in enumerate(days)
    ]
    quarantine_df = record_quarantine(
        spark, write_tables(tmp_path, measurement_log=log)
    )
    assert quarantine_df.count() == len(days) - 365


def test_large_payloads_are_fully_parsed(spark):
    notes = ["x" * 500_000, '\\"' * 200_000, {str(n): n + 0.5 for n in range(50_000)}]
    payloads = [json.dumps({"note": note, "code": "A"}) for note in notes]
    payloads.append(json.dumps(notes[-1] | {"code": "A"}))
    for note in ("[" * 5_000 + "]" * 5_000, "0." + "3" * 5_000):
        payloads.append(f'{{"note":{note},"code":"A"}}')
    parsed_df = with_text_fields(
        spark.createDataFrame(zip(payloads), "payload string"), ["code"]
    )
    assert rows(parsed_df.select("code")) == [("A",)] * 6


def apply(spark, column_fn, values) -> dict:
    df = spark.createDataFrame(zip(values), "text string")
    return dict(rows(df.select("text", column_fn(F.col("text")).alias("result"))))


def test_decimal_value_parses_only_valid_decimals(spark):
    valid = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "007": 7.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "Infinity",
        "inf",
        "7,4",
        "1d",
        "1f",
        "0x1p3",
        "1e",
        "1\n",
        "١",
    ]
    assert apply(spark, decimal_value, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        "2024-04-01",
        "2024-04-01 10:00:00Z",
        "2024-04-01T10:00Z",
        "2024-04-01T10:00:00",
        "2024-04-01T10:00:00+00:00",
        "2024-04-01T10:00:00.Z",
        "2024-04-01T10:00:00.1234567890Z",
        "2024-04-01T24:00:00Z",
        "2024-04-01T23:59:60Z",
        "2024-04-31T10:00:00Z",
        "2100-02-29T10:00:00Z",
        "2024-00-01T10:00:00Z",
        "2024-04-01T10:00:00Z\n",
    ]
    assert apply(spark, parse_epoch_ms, invalid) == dict.fromkeys(invalid)


def test_timestamp_round_trip_floors_to_milliseconds(spark):
    rng = random.Random(3)
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        datetime(1970, 1, 1, 0, 0, 0, 999),
    ]
    for _ in range(999):
        timestamps.append(
            datetime.min + timedelta(microseconds=rng.randrange(3 * 10**17))
        )
    expected = {
        f"{ts.isoformat()}Z": f"{ts.isoformat(timespec='milliseconds').removesuffix('.000')}Z"
        for ts in timestamps
    }
    assert (
        apply(spark, lambda col: format_instant_ms(parse_epoch_ms(col)), expected)
        == expected
    )


def test_enriched_messages_round_trip_and_invalid_payloads_are_quarantined(
    spark, tmp_path
):
    originals = [
        (1, 'q"\\\n\x01é😀', 2**31 - 1, -(2**31), "junk", ("1.50", "-0")),
        (2, "", None, None, None, (None, None)),
    ]
    reason_by_payload = {
        None: "null_payload",
        '{"code":"A"': "malformed",
        '{"code":"A","location":"here"}': "malformed",
        '{"code":"A","extra":null}': "unknown_field",
        '{"code":"A","location":{"lat":"1","alt":"2"}}': "unknown_field",
        '{"code":"A","count":2147483648}': "bad_number",
    }
    enriched_df = spark.createDataFrame(
        originals, f"log_offset bigint, {schemas.ENRICHED_SCHEMA}"
    )
    invalid_df = spark.createDataFrame(
        [(3, "A", payload) for payload in reason_by_payload], schemas.RECORD_SCHEMA
    )
    messages_df = encode_enriched(enriched_df, "log_offset")
    assert rows(messages_df)[1] == (
        2,
        "",
        '{"code":"","location":{"lat":null,"lon":null}}',
    )

    loaded_df = load_enriched_messages(messages_df.union(invalid_df), str(tmp_path))
    assert rows(loaded_df) == [(*row[:-1], *row[-1]) for row in originals]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert dict(rows(quarantine_df.select("payload", "reason"))) == reason_by_payload


def test_numeric_coordinates_preserve_source_text(spark):
    nested_array = "[" * 1200 + "]" * 1200
    numeric_payload = '{"code":"A","location":{"lat":0.00012,"lon":43.10}}'
    payloads = [numeric_payload, f'{{"code":"B","note":{nested_array}}}']
    messages_df = spark.createDataFrame(
        [(1, None, payload) for payload in payloads], schemas.RECORD_SCHEMA
    )
    decoded_df = decoding.decode_enriched(messages_df).select(
        "code", "location.*", "reason"
    )
    assert rows(decoded_df) == [
        ("A", "0.00012", "43.10", None),
        ("B", None, None, "unknown_field"),
    ]


def test_strict_mode_error_identifies_invalid_record(spark, tmp_path):
    data_dir = write_tables(tmp_path, measurement_log=[make_measurement(1, "A", 1)])
    assert rows(record_quarantine(spark, data_dir, strict=True)) == []
    write_tables(tmp_path, measurement_log=[make_measurement(42, "A", None)])
    with pytest.raises(
        Exception, match="measurement_log at offset 42: missing_measuring"
    ):
        record_quarantine(spark, data_dir, strict=True)
