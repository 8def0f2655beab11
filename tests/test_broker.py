"""Tests for the Kafka source and sink. No test connects to a broker."""

import json

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    NOON,
    parse_utc,
    make_measurement,
    make_registration,
    rows,
    write_tables,
)
from weirline.plans.topics import republish_topics
from weirline.sinks.broker import Outbound, TopicSink
from weirline.sources.broker import TopicSource, to_log_records
from weirline.streaming.changelogs import enriched_updates_stream
from weirline.streaming.job import StreamSettings
from weirline.streaming.station_app import station_app_stream
from weirline.streaming.tables import (
    balance_registry_join_stream,
    registry_table_stream,
)

TOPIC_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
SOURCE = TopicSource("host:1")
SINK = TopicSink("host:1")

# A's newer position has a lower offset in a different partition. B's has a backdated timestamp.
PARTITIONED_REGISTRY = (
    [make_registration(900, "A", "January", "0", "2024-01-01")],
    [
        make_registration(5, "A", "April", "0", "2024-04-01"),
        make_registration(6, "B", "first", "0", "2024-04-02"),
        make_registration(7, "B", "backdated", "0", "2024-02-01"),
    ],
)


def create_topic_df(spark, *partitions):
    kafka_records = [
        (key and key.encode(), payload.encode(), partition, offset, timestamp)
        for partition, records in enumerate(partitions)
        for offset, key, payload, timestamp in records
    ]
    return spark.createDataFrame(kafka_records, TOPIC_SCHEMA)


@pytest.fixture
def sends(monkeypatch) -> list[list]:
    """Capture the records of each TopicSink.send call, preserving write order within each task."""
    batches = []

    def capture_send(sink, df):
        batches.append(df.withColumn("task", spark_partition_id()).collect())

    monkeypatch.setattr(TopicSink, "send", capture_send)
    return batches


@pytest.fixture
def produce(spark, tmp_path, monkeypatch):
    """Stub topics with Parquet file streams and return a function that appends records to one."""

    def read_file_stream(_, spark, name):
        return spark.readStream.schema(TOPIC_SCHEMA).parquet(str(tmp_path / name))

    def append_records(name, *partitions):
        create_topic_df(spark, *partitions).write.mode("append").parquet(
            str(tmp_path / name)
        )

    monkeypatch.setattr(TopicSource, "stream", read_file_stream)
    return append_records


def messages(sends, topic) -> list[dict]:
    return [
        json.loads(row.value) for batch in sends for row in batch if row.topic == topic
    ]


def get_counts_with_latitude(sends, topic="enriched_messages") -> list[tuple]:
    return [
        (m["code"], m["count"], m["location"]["lat"]) for m in messages(sends, topic)
    ]


def test_reader_options():
    source = TopicSource("host:1", {"registry_log": "stations"}, {"minPartitions": "5"})
    assert source.reader_options("registry_log") == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "stations",
        "startingOffsets": "earliest",
        "minPartitions": "5",
    }
    assert "maxOffsetsPerTrigger" in source.reader_options("measurement_log")


def test_producer_options_are_passed_to_writer(spark, monkeypatch):
    actual = {}
    monkeypatch.setattr(
        DataFrameWriter, "format", lambda w, name: actual.update(format=name) or w
    )
    monkeypatch.setattr(
        DataFrameWriter, "options", lambda w, **options: actual.update(options) or w
    )
    monkeypatch.setattr(DataFrameWriter, "save", lambda w: actual.update(saved=True))
    SINK.publish(
        Outbound("feed", spark.sql("SELECT 'A' AS record_key, '{}' AS payload"))
    )
    assert actual == {
        "format": "kafka",
        "kafka.bootstrap.servers": "host:1",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.linger.ms": "1",
        "kafka.enable.idempotence": "true",
        "saved": True,
    }


def test_offsets_are_unique_and_preserve_partition_order(spark):
    positions = [(0, 0), (1, 0), (0, 1), (1, 1)]
    records = [
        (None, f"é{n}".encode(), *position, parse_utc(NOON))
        for n, position in enumerate(positions)
    ]
    log = rows(to_log_records(spark.createDataFrame(records, TOPIC_SCHEMA)))
    assert len({record[0] for record in log}) == 4
    assert [record[1:] for record in log] == [
        (None, f"é{n}", parse_utc(NOON)) for n in range(4)
    ]


def test_hot_key_is_sent_in_ordered_batches(spark, sends):
    key = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 11 > 0 THEN string(id % 11) END AS record_key"
    shuffled_df = spark.range(3000).orderBy(F.hash("id"))
    shuffled_df = shuffled_df.selectExpr(
        "id AS log_offset", key, "string(id) AS payload"
    )
    TopicSink("host:1", wave_rows=250).publish(
        Outbound("feed", shuffled_df, ["log_offset"])
    )
    assert len(sends) == 4 and sum(map(len, sends)) == 3000
    for key in (b"hot", b"7"):
        key_batches = [[row for row in batch if row.key == key] for batch in sends]
        assert all(
            len({row.task for row in batch}) == 1 and len(batch) < 270
            for batch in key_batches
        )
        offsets = [int(row.value) for batch in key_batches for row in batch]
        assert offsets == sorted(offsets)


def test_topics_are_republished(spark, monkeypatch, sends):
    flow_records = [make_measurement(n, "A", 2.5) for n in (3, 1, 2)]
    prior_balances = [
        (n, code, f'{{"code":"{code}","count":9}}', parse_utc(NOON))
        for n, code in enumerate("AB")
    ]
    topics = {
        "measurement_log": [[*flow_records, make_measurement(4, None, 8, "pH")]],
        "registry_log": PARTITIONED_REGISTRY,
        "balance_log": [prior_balances],
    }
    monkeypatch.setattr(
        TopicSource,
        "read",
        lambda _, spark, name: create_topic_df(spark, *topics[name]),
    )
    republish_topics(spark, SOURCE, TopicSink("host:1", {"flow_feed": "flow"}))
    assert messages(sends, "flow") == [json.loads(record[2]) for record in flow_records]
    assert [message["measuring"] for message in messages(sends, "high_ph_feed")] == [8]
    assert messages(sends, "balance_changelog") == [
        {"code": "A", "count": n, "measuring": 2 * n, "date_measuring": NOON}
        for n in (1, 2, 3)
    ]
    assert get_counts_with_latitude(sends) == [
        *(("A", n, "April") for n in (1, 2, 3)),
        ("B", 9, "backdated"),
    ]


def test_stream_keeps_latest_position_across_partitions(spark, tmp_path, produce):
    def run_registry_stream():
        settings = StreamSettings(source=SOURCE)
        registry_df = registry_table_stream(
            spark, "unused", str(tmp_path / "out"), settings
        )
        return rows(registry_df.select("code", "latitude"))

    produce("registry_log", *PARTITIONED_REGISTRY)
    assert run_registry_stream() == [("A", "April"), ("B", "backdated")]
    produce(
        "registry_log", [], [], [make_registration(0, "A", "May", "0", "2024-05-01")]
    )
    assert run_registry_stream() == [("A", "May"), ("B", "backdated")]


@pytest.mark.parametrize("every_change, counts", [(False, [30]), (True, range(1, 31))])
def test_station_app_publishes_messages_in_order_per_station(
    spark, tmp_path, sends, every_change, counts
):
    log = [make_measurement(n * 7 % 30, "A", 1) for n in range(30)]
    write_tables(
        tmp_path,
        measurement_log=log[:15],
        registry_log=[make_registration(1, "A", "1", "1")],
    )
    data_dir = write_tables(tmp_path, measurement_log=log[15:])
    station_app_stream(
        spark, data_dir, settings=StreamSettings(sink=SINK), every_change=every_change
    )
    assert [m["count"] for m in messages(sends, "balance_changelog")] == list(
        range(1, 31)
    )
    assert get_counts_with_latitude(sends) == [("A", count, "1") for count in counts]


def test_balance_registry_join_is_published(spark, tmp_path, sends):
    def ingest(**logs):
        data_dir = write_tables(tmp_path / "in", **logs)
        settings = StreamSettings(sink=SINK)
        balance_registry_join_stream(spark, data_dir, str(tmp_path / "out"), settings)

    ingest(balance_log=[(1, None, '{"code":"A","count":9}', parse_utc(NOON))])
    ingest(
        registry_log=[
            make_registration(1, "A", "1", None),
            make_registration(2, "B", "2", None),
        ]
    )
    ingest(balance_log=[(2, None, '{"code":"A","count":10}', parse_utc(NOON))])
    assert [(row.key, row.value) for batch in sends for row in batch] == [
        (b"A", b'{"code":"A","count":%d,"location":{"lat":"1","lon":null}}' % n)
        for n in (9, 10)
    ]


def test_enriched_updates_stream_reads_and_writes_topics(spark, produce, sends):
    produce(
        "measurement_log",
        [make_measurement(n, "A", 1, received=f"2024-04-0{n}") for n in (2, 3)],
    )
    registrations = [
        make_registration(9 - n, "A", str(n), "0", f"2024-04-0{n * n}") for n in (1, 2)
    ]
    produce("registry_log", registrations[:1], registrations[1:])
    enriched_updates_stream(
        spark, "unused", settings=StreamSettings(source=SOURCE, sink=SINK)
    )
    expected = [("A", 1, "1"), ("A", 2, "1"), ("A", 2, "2")]
    assert get_counts_with_latitude(sends, "enriched_updates") == expected
