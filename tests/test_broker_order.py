"""Test partitioned topic ordering against a pure Python reference, using synthetic records."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import count, spark_partition_id, struct

from tests.support import NOON, parse_utc, get_physical_plan, rows, write_tables
from weirline.operators import broker_order
from weirline.operators.broker_order import as_ordered_log
from weirline.operators.skew import with_range_index
from weirline.sources import stored

RECORD_COUNT = 1200

# Producer timestamp of the nth record, in seconds relative to NOON.
TIMESTAMP_GENERATORS = {
    "steady": lambda n: n,
    "jittering": lambda n: n // 5 + n * 37 % 41,
    "backwards": lambda n: -n,
    "stopped": lambda n: 0,
    "once far ahead": lambda n: 10**8 if n == 30 else n,
}


def topic(clock: str) -> list[tuple]:
    """Generate records skewed towards partition 0, with adjacent records sharing an offset."""
    ids = random.Random(1).sample(range(RECORD_COUNT), RECORD_COUNT)
    timestamps = [
        parse_utc(NOON) + timedelta(seconds=TIMESTAMP_GENERATORS[clock](n))
        for n in range(RECORD_COUNT)
    ]
    return [
        (ids[n], "t", max(n % 10 - 6, 0), n // 2, None, str(n), timestamps[n])
        for n in ids
    ]


def ordered(spark, directory, records):
    data_dir = write_tables(directory, broker_records=records)
    return as_ordered_log(stored.broker_records(spark, data_dir))


def expected_log(records) -> list[tuple]:
    def get_sort_key(record):
        record_id, _, partition, offset = record[:4]
        running_max_ts = max(
            other[6]
            for other in records
            if other[2] == partition and other[3] <= offset
        )
        return running_max_ts, partition, offset, record_id

    return [
        (n, *record[4:]) for n, record in enumerate(sorted(records, key=get_sort_key))
    ]


@pytest.mark.parametrize("clock", TIMESTAMP_GENERATORS)
def test_log_offsets_follow_broker_order(spark, tmp_path, tiny_slices, clock):
    assert rows(ordered(spark, tmp_path, topic(clock))) == expected_log(topic(clock))


@pytest.mark.parametrize("entries", [3, 8])
def test_low_slice_limit_does_not_change_offsets(
    spark, tmp_path, tiny_slices, monkeypatch, entries
):
    monkeypatch.setattr(broker_order, "MAX_SLICES", entries)
    assert rows(ordered(spark, tmp_path, topic("jittering"))) == expected_log(
        topic("jittering")
    )


def test_ordering_uses_one_balanced_shuffle_and_no_join(spark, tmp_path, tiny_slices):
    log_df = ordered(spark, tmp_path, topic("steady"))
    assert get_physical_plan(log_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(log_df)
    partition_sizes_df = log_df.groupBy(spark_partition_id()).agg(count("log_offset"))
    assert max(size for _, size in rows(partition_sizes_df)) < RECORD_COUNT / 3


@pytest.mark.parametrize("clock", ["backwards", "stopped", "once far ahead"])
def test_running_max_timestamp_ties_are_sorted_in_slices(
    spark, tmp_path, tiny_slices, clock
):
    assert "_slice" in get_physical_plan(ordered(spark, tmp_path, topic(clock)))


def test_range_index_does_not_duplicate_struct_expression(spark):
    bounds = [{"id": n} for n in range(1, 100)]
    indexed_df = with_range_index(spark.range(100), "number", struct("id"), bounds)
    assert get_physical_plan(indexed_df).count("cast(") <= 1
    assert rows(indexed_df) == [(n, n) for n in range(100)]
