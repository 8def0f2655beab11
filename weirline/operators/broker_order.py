"""Total ordering of a partitioned topic: by offset within a partition, by time across partitions.

A record's *ordering time* (``turn_us``) is the running maximum of message time in its partition, in
offset order. It never decreases, so sorting by it merges partitions while preserving their order.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    from_json,
    get,
    lit,
    struct,
    unix_micros,
)

from weirline.frames import evaluate_once, materialize, union_by_name
from weirline.functions.numbers import INT64_MIN
from weirline.operators.series import Series, running_max, running_sum
from weirline.operators.skew import MAX_SLICES, Slices, with_range_index

PARTITION_KEY = ("topic", "partition_id")
BROKER_ORDER = ("turn_us", "partition_id", "partition_offset", "record_id")


def with_ordering_time(records: DataFrame) -> DataFrame:
    """Add the ordering time ``turn_us``. Records with the same offset get the same value."""
    received_us = unix_micros("received_at")
    by_offset = Series.over(
        records.withColumn("_latest_first", -received_us),
        keys=PARTITION_KEY,
        order=["partition_offset", "_latest_first", "record_id"],
    )
    return by_offset.scan(turn_us=running_max(received_us)).rows.drop("_latest_first")


def assign_log_offsets(records: DataFrame, start_offset: int = 0) -> DataFrame:
    """Assign consecutive ``log_offset`` values to each topic's records in broker order."""
    ordered = Series.over(records, keys=["topic"], order=BROKER_ORDER)
    numbered = ordered.scan(_place=running_sum(lit(1))).rows
    return numbered.withColumn("log_offset", col("_place") + (start_offset - 1)).drop(
        "_place"
    )


def as_ordered_log(records: DataFrame) -> DataFrame:
    """Convert one topic's stored records to an ordered log, shuffling messages only once.

    The topic is range-partitioned into *spans* of ordering time, each sorted and numbered by one
    task. Spans over twice the average size (e.g. from clock skew) are numbered in slices instead.
    """
    timestamped = records.withColumn(
        "_us", coalesce(unix_micros("received_at"), lit(INT64_MIN))
    )
    slices = Slices.find(timestamped, keys=["topic"], order=["_us"])
    span_records = _with_spans(timestamped, slices).drop("topic")
    counts = dict(span_records.groupBy("_span").count().collect())
    span_sizes = [counts.get(span, 0) for span in range(slices.partitions)]
    avg_size = sum(span_sizes) / slices.partitions
    skewed_spans = [span for span, size in enumerate(span_sizes) if size > 2 * avg_size]

    is_skewed = col("_span").isin(skewed_spans)
    log = _assign_span_offsets(span_records.filter(~is_skewed), slices.partitions)
    if skewed_spans:
        log = union_by_name(
            log, _assign_skewed_span_offsets(span_records.filter(is_skewed))
        )
    offset = _get_literal_array_item([0, *accumulate(span_sizes)], col("_span")) + col(
        "log_offset"
    )
    return log.select(
        offset.alias("log_offset"), "record_key", "payload", "received_at"
    )


def _with_spans(records: DataFrame, slices: Slices) -> DataFrame:
    """Add ``_span``, an index monotonic in ordering time, without computing ordering times.

    In each partition, a span starts at the first offset whose time is in that span or a later one,
    so a record's ordering time always comes from its own span. At most ``MAX_SLICES`` boundaries
    are collected to the driver, so a topic with very many partitions gets fewer spans.
    """
    num_spans = slices.partitions if slices.has_hot_keys else 1
    if num_spans > 1:
        num_spans = min(
            num_spans, MAX_SLICES // records.select("partition_id").distinct().count()
        )
    if num_spans < 2:
        return evaluate_once(records, "_span", lit(0))
    start_times = [
        slices.cuts[len(slices.cuts) * span // num_spans][1]
        for span in range(1, num_spans)
    ]
    by_time = with_range_index(records, "_span", col("_us"), start_times)
    first_offsets = (
        by_time.groupBy("partition_id", "_span")
        .agg(F.min("partition_offset"))
        .collect()
    )

    span_by_start, min_offsets = {}, {}
    for partition, span, offset in sorted(first_offsets, reverse=True):
        if partition not in min_offsets or offset < min_offsets[partition]:
            span_by_start[partition, offset], min_offsets[partition] = span, offset
    span_starts, span_ids = zip(*sorted(span_by_start.items()))
    bound_cols = ("partition_id", "partition_offset")
    bounds = [dict(zip(bound_cols, start)) for start in span_starts]
    indexed = with_range_index(records, "_span", struct(*bound_cols), bounds)
    return evaluate_once(
        indexed,
        "_span",
        _get_literal_array_item(span_ids, col("_span") - 1).cast("int"),
    )


def _assign_span_offsets(span_records: DataFrame, num_partitions: int) -> DataFrame:
    """Add a zero-based ``log_offset`` within each span."""
    offset_window = Window.partitionBy("partition_id", "_span").orderBy(
        "partition_offset", desc_nulls_first("received_at"), "record_id"
    )
    ordering_time = F.max("received_at").over(
        offset_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    row_number = F.sum(lit(1)).over(
        Window.partitionBy("_span")
        .orderBy(*BROKER_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timestamped = span_records.repartitionById(num_partitions, "_span").withColumn(
        "turn_us", unix_micros(ordering_time)
    )
    return timestamped.withColumn("log_offset", row_number - 1)


def _assign_skewed_span_offsets(span_records: DataFrame) -> DataFrame:
    """Assign offsets within spans of any size by treating each span as a separate topic."""
    topic = col("_span").alias("topic")
    metadata = span_records.select(
        "record_id", topic, "partition_id", "partition_offset", "received_at"
    )
    timestamped = materialize(with_ordering_time(materialize(metadata)))
    return span_records.join(
        assign_log_offsets(timestamped).select("record_id", "log_offset"), "record_id"
    )


def _get_literal_array_item(values: Sequence[int], index: Column) -> Column:
    return get(from_json(lit(json.dumps(values)), "array<bigint>"), index)
