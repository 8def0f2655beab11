"""Streams that forward measurement messages unchanged."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    nvl,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from weirline import schemas
from weirline.frames import union_by_name
from weirline.operators.decoding import (
    decode_measurements,
    is_flow_record,
    is_high_ph,
    prefilter_by_label,
)
from weirline.sinks.broker import Outbound
from weirline.sinks.tables import Feed, route_to_feeds
from weirline.streaming.job import StreamJob, StreamSettings


def flow_feed_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Forward flow measurements to a dedicated feed, with key and payload unchanged."""
    job = StreamJob("flow_feed", spark, data_dir, output_dir, settings)
    return _forward_to_feed(job, "flow_feed", schemas.FLOW, is_flow_record())


def high_ph_feed_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Forward pH measurements above 7 to a dedicated feed, with key and payload unchanged."""
    job = StreamJob("high_ph_feed", spark, data_dir, output_dir, settings)
    return _forward_to_feed(job, "high_ph_feed", schemas.PH, is_high_ph())


def measurement_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Deduplicate messages, regardless of how often or how late they are redelivered.

    Duplicates have the same key and an identical payload. The state holds a SHA-256 digest per
    message instead of its payload, and never expires.
    """
    job = StreamJob("measurement_dedup", spark, data_dir, output_dir, settings)
    feed = job.feed("distinct_messages", schemas.RECORD_SCHEMA)
    # The length prefix distinguishes null keys from empty ones and marks where the payload begins.
    key_length = nvl(octet_length("record_key"), lit(-1))
    hash_input = concat_ws(":", key_length, "record_key", "payload")
    hashed_records = (
        job.log(schemas.MEASUREMENT_LOG)
        .filter(col("payload").isNotNull())
        .select(*feed.columns, unhex(sha2(hash_input, 256)).alias("digest"))
    )
    # Streaming dropDuplicates has no partial aggregation, so a heavily duplicated message would skew
    # one task. Counting does have it: a message is new if all its occurrences so far are in this batch.
    digest_counts = hashed_records.groupBy("digest").agg(
        count("*").alias("copies_so_far")
    )

    def write_batch(batch: DataFrame, version: int) -> None:
        record = when(col("log_offset").isNotNull(), struct(*feed.columns))
        is_new = count("log_offset") == F.max("copies_so_far")
        messages = batch.groupBy("digest").agg(
            F.min(record).alias("first"), is_new.alias("is_new")
        )
        feed.append(messages.filter("is_new").select("first.*"), version)

    job.run(
        union_by_name(hashed_records, digest_counts),
        write_batch,
        "update",
        outbound=partial(_build_ordered_outbound, feed),
    )
    return feed.read().select("record_key", "payload", "log_offset")


def _forward_to_feed(
    job: StreamJob, name: str, label: str, condition: Column
) -> DataFrame:
    feed = job.feed(name, schemas.RECORD_SCHEMA)
    routes = {job.quarantine: col("reason").isNotNull(), feed: condition}

    def write_batch(batch: DataFrame, version: int) -> None:
        route_to_feeds(
            decode_measurements(prefilter_by_label(batch, label)), routes, version
        )

    log = job.log(schemas.MEASUREMENT_LOG).select(feed.columns)
    job.run(log, write_batch, outbound=partial(_build_ordered_outbound, feed))
    return feed.read()


def _build_ordered_outbound(feed: Feed, version: int) -> list[Outbound]:
    return [Outbound.of(feed, version, "log_offset")]
