"""Example-based tests for the topic dump jobs and the backfill. All records are synthetic."""

import json
import math

import pytest

from tests.support import (
    assert_matches_sql,
    parse_utc,
    make_measurement,
    make_registration,
    rows,
    write_tables,
)
from weirline.plans import backfill_sql, topics
from weirline.plans.backfill import history_backfill
from weirline.plans.balances import flow_balance


def dump(data_dir, records) -> str:
    return write_tables(
        data_dir, broker_records=[(-n, *record) for n, record in enumerate(records)]
    )


def test_partition_audit(spark, tmp_path):
    records = [
        ("t", 0, 1, "A", "é", parse_utc("2024-01-02")),
        ("t", 0, 1, "", None, parse_utc("2024-01-01")),
        ("t", 0, 2, None, "abc", parse_utc("2024-01-01")),
        ("t", 0, 3, "B", "", parse_utc("2024-01-02")),
        ("t", 1, 1, "A", None, parse_utc("2024-01-01")),
        ("t", 1, 2, "B", None, parse_utc("2024-01-01")),
        ("t", 1, 3, "B", None, parse_utc("2024-01-01")),
        ("u", 1, 1, "A", "x", parse_utc("2024-01-01")),
    ]
    assert rows(topics.topic_partition_audit(spark, dump(tmp_path, records))) == [
        ("t", 0, 4, 1, 5, 3, 2, 1, 1),
        ("t", 1, 3, 0, 0, 2, 2, 1, 0),
        ("u", 1, 1, 0, 1, 1, 0, 0, 0),
    ]


def test_daily_increments(spark, tmp_path):
    def make_record(partition, offset, day, count, measuring, extra_fields=""):
        payload = (
            f'{{"code":"A","count":{count},"measuring":{measuring}{extra_fields}}}'
        )
        return (
            "enriched",
            partition,
            offset,
            None,
            payload,
            parse_utc(f"2024-01-0{day}"),
        )

    records = [
        make_record(0, 1, 1, 1, 2**31 - 1),
        make_record(
            0, 2, 1, '"3"', -(2**31) + 4, ',"location":{"lat":0.00012,"lon":43.10}'
        ),
        make_record(1, 1, 2, 1, 2**31 - 1),
        make_record(1, 2, 3, 2.9, 10),
        make_record(0, 3, 4, 7, 0, ',"extra":null'),
        make_record(0, 4, 2, 4, 15, ',"location":{"lat":"1"}'),
        make_record(0, 5, 4, "null", 1),
        make_record(0, 6, 4, 9, 1, ',"location":""'),
        make_record(0, 7, 4, 9, 1, ',"location":[]'),
    ]
    result_df = topics.enriched_daily_increments(
        spark, dump(tmp_path, records), str(tmp_path / "out")
    )
    assert [(day.day, *rest) for _, day, *rest in rows(result_df)] == [
        (1, 2, 2, 5, "0.00012", "43.10"),
        (2, 1, 2, 5, "1", None),
        (3, 1, 0, 0, None, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine_df.select("partition_offset", "reason")) == [
        (3, "unknown_field"),
        (5, "bad_number"),
        (6, "malformed"),
        (7, "malformed"),
    ]


def test_topic_dump_is_replayed_in_broker_order(spark, tmp_path):
    records = [
        ("measurements", 1, *make_measurement(1, "A", 10, received="2024-04-02")),
        ("measurements", 0, *make_measurement(50, "A", 1, received="2024-04-01")),
        ("registry", 0, *make_registration(1, "A", "1", "2")),
    ]
    outbox_df = topics.topic_dump_replay(spark, dump(tmp_path, records))
    messages = rows(outbox_df.select("topic", "log_offset", "payload"))
    assert [
        (topic, json.loads(payload)["measuring"]) for topic, _, payload in messages
    ] == [
        *(("balance_changelog", total) for total in (1, 11)),
        *(("enriched_messages", total) for total in (1, 11)),
        *(("flow_feed", value) for value in (1, 10)),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir", "empty_dir"])
def test_backfill_matches_reference_sql(spark, request, tiny_slices, tables):
    data_dir = request.getfixturevalue(tables)
    backfill_df = history_backfill(spark, data_dir)
    assert_matches_sql(
        backfill_df.drop("payload"), backfill_sql.BACKFILLED_READINGS, data_dir
    )
    for _, code, _, payload, *field_values in rows(backfill_df):
        field_names = ("code", "date_measuring", "type_measuring", "measuring")
        assert list(json.loads(payload).items()) == list(
            zip(field_names, (code, *field_values))
        )


def test_backfill_writes_each_reading_once_to_measurement_log(spark, tmp_path):
    def run_backfill(*readings):
        data_dir = write_tables(tmp_path / "in", measurement_history=readings)
        backfill_df = history_backfill(spark, data_dir, str(tmp_path / "out"))
        return rows(backfill_df.select("place", "reading_id", "date_measuring"))

    pre_epoch = (7, "A", parse_utc("1969-12-31T23:59:59.999999"), "Q", 1.5)
    initial_rows = [
        (1, 7, "1969-12-31T23:59:59.999999Z"),
        (2, 2, "2024-01-01T00:00:00.120Z"),
    ]
    nan_reading = (3, "A", parse_utc("2024-01-01"), "Q", math.nan)
    assert (
        run_backfill(
            pre_epoch,
            pre_epoch,
            nan_reading,
            (2, "A", parse_utc("2024-01-01T00:00:00.12"), "Q", 2.0),
        )
        == initial_rows
    )
    assert run_backfill() == initial_rows
    final_rows = run_backfill(pre_epoch, (1, "A", parse_utc("2024-01-02"), "Q", 4.0))
    assert final_rows == [*initial_rows, (3, 1, "2024-01-02T00:00:00Z")]
    log_df = spark.read.parquet(str(tmp_path / "out" / "measurement_log.parquet"))
    assert [
        sequence_number
        for _, sequence_number in rows(log_df.select("log_offset", "place"))
    ] == [1, 2, 3]
    assert rows(flow_balance(spark, str(tmp_path / "out"))) == [
        ("A", 3, 7, "2024-01-02T00:00:00Z")
    ]
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "version=2")
    )
    assert rows(quarantine_df.select("reading_id", "reason")) == [(3, "bad_number")]
