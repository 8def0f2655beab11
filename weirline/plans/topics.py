"""Jobs over live or dumped broker topics: a batch run of the application, and two reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    isnull,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
    zeroifnull,
)

from weirline import schemas
from weirline.application import INPUT_LOGS, StationApp
from weirline.folders import Folder, resolve_output_folder, create_temp_folder
from weirline.frames import materialize, union_by_name
from weirline.functions.instants import to_utc_date
from weirline.functions.numbers import wrap_int32
from weirline.operators import decoding
from weirline.operators.balances import get_latest_balances
from weirline.operators.broker_order import (
    BROKER_ORDER,
    PARTITION_KEY,
    as_ordered_log,
    with_ordering_time,
)
from weirline.operators.encoding import encode_enriched
from weirline.operators.enrichment import enrich, flatten_location
from weirline.operators.registry import position_struct
from weirline.operators.series import Series, lag_fold, running_max
from weirline.session import run_concurrently
from weirline.sinks.broker import Outbound, TopicSink
from weirline.sinks.tables import save
from weirline.sources import stored
from weirline.sources.broker import TopicSource


def republish_topics(spark: SparkSession, source: TopicSource, sink: TopicSink) -> None:
    """Read the three log topics from their earliest offsets and republish the output topics."""
    records_by_log = {name: source.dump(spark, name) for name in schemas.LOGS}
    for output in build_outbound_messages(records_by_log, create_temp_folder(spark)):
        sink.publish(output)


def topic_dump_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the application on a topic dump and write the messages that it would publish."""
    dump_df = stored.broker_records(spark, data_dir)
    records_by_log = {
        log: dump_df.filter(col("topic") == topic)
        for log, topic in schemas.LOG_TOPICS.items()
    }
    return write_outbox(
        records_by_log, resolve_output_folder(spark, output_dir) / "outbox"
    )


def write_outbox(records_by_log: dict[str, DataFrame], folder: Folder) -> DataFrame:
    """Write every outbound message with its ``topic`` and the ``log_offset`` that triggered it."""
    outputs = build_outbound_messages(records_by_log, create_temp_folder(folder.spark))
    messages_df = union_by_name(
        *(out.messages.withColumn("topic", lit(out.name)) for out in outputs)
    )
    return save(
        messages_df.select("topic", "record_key", "payload", "log_offset"), folder
    )


def build_outbound_messages(
    records_by_log: dict[str, DataFrame], work_folder: Folder
) -> list[Outbound]:
    """Build both feeds, the balances and the enriched balances from each log's broker records.

    Every keyed flow record emits one balance, plus a location-enriched balance if the station is
    registered. Stations with no flow records use the latest balance published by an earlier run.
    """
    ordering_actions = (
        partial(as_ordered_log, records_df) for records_df in records_by_log.values()
    )
    logs = dict(
        zip(records_by_log, run_concurrently(work_folder.spark, *ordering_actions))
    )
    measurements_df = decoding.prefilter_by_label(
        logs[schemas.MEASUREMENT_LOG], schemas.FLOW, schemas.PH
    )
    logs[schemas.MEASUREMENT_LOG] = measurements_df
    app = StationApp(work_folder)
    app.apply(
        decoding.decode_logs({name: logs[name] for name in INPUT_LOGS}),
        0,
        every_change=True,
    )

    prior_balances_df = get_latest_balances(
        decoding.decode_balances(logs[schemas.BALANCE_LOG])
    )
    inactive_df = prior_balances_df.join(app.balances.read(), "code", "anti")
    enriched_df = enrich(
        inactive_df,
        app.registry.read().select("code", position_struct().alias("position")),
    )
    return [
        *app.outbound(0),
        Outbound(app.enriched_messages.name, encode_enriched(enriched_df)),
    ]


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's volume, out-of-order records and keys shared with other partitions.

    Balance ordering holds only while a key stays in one partition. A key's primary partition holds
    most of its records; those elsewhere count as ``stray_records``. ``behind_records`` counts records
    with an earlier timestamp than some lower-offset record in the same partition.
    """
    dump_df = stored.broker_records(spark, data_dir)
    key_stats_df = dump_df.groupBy(*PARTITION_KEY, "record_key").agg(
        count("*").alias("records"), F.sum(octet_length("payload")).alias("bytes")
    )
    # Each key now has one row per topic partition, so hot keys cannot skew the window.
    key_window = Window.partitionBy("topic", "record_key")
    primary_partition = first("partition_id").over(
        key_window.orderBy(desc("records"), "partition_id")
    )
    is_keyed = col("record_key").isNotNull()
    record_count = col("records")
    is_misrouted = is_keyed & (col("partition_id") != col("home"))
    partition_stats_df = (
        key_stats_df.withColumns(
            {"home": primary_partition, "partitions": count("*").over(key_window)}
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum(record_count).alias("records"),
            F.sum(when(is_keyed, 0).otherwise(record_count)).alias("unkeyed_records"),
            zeroifnull(F.sum("bytes")).alias("payload_bytes"),
            count_if(is_keyed).alias("distinct_keys"),
            count_if(is_keyed & (col("partitions") > 1)).alias("split_keys"),
            F.sum(when(is_misrouted, record_count).otherwise(0)).alias("stray_records"),
        )
    )
    # Offset ties are sorted by timestamp, so tied records never mark each other as out of order.
    received_us = unix_micros("received_at").alias("at_us")
    order_cols = ["partition_offset", "at_us", "record_id"]
    timestamps = dump_df.select(
        *PARTITION_KEY, "partition_offset", received_us, "record_id"
    )
    timestamps = Series.over(timestamps, keys=PARTITION_KEY, order=order_cols).scan(
        latest=running_max(col("at_us"))
    )
    late_count = count_if(col("at_us") < col("latest")).alias("behind_records")
    return partition_stats_df.join(
        timestamps.rows.groupBy(*PARTITION_KEY).agg(late_count), list(PARTITION_KEY)
    )


def enriched_daily_increments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the enriched topic's running balances to daily increments per station, with location.

    Messages are deduplicated and processed in broker order. A message whose count increased adds
    its count and sum deltas; any other, such as one from a restarted run, adds nothing. Invalid
    messages are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    topic_df = stored.broker_records(spark, data_dir).filter(
        col("topic") == schemas.ENRICHED_TOPIC
    )
    null_reasons = {
        "code": "missing_code",
        "count": "bad_number",
        "measuring": "bad_number",
    }
    reason = coalesce(
        "reason", *(when(isnull(name), error) for name, error in null_reasons.items())
    )
    derived_cols = {"reason": reason, "digest": unhex(sha2("payload", 256))}
    decoded_df = decoding.drop_accepted_payloads(
        decoding.decode_enriched(topic_df).withColumns(derived_cols)
    )
    fields = ("code", "count", "measuring", "location")
    decoded_df = materialize(
        decoded_df.select(*topic_df.columns, *derived_cols, *fields)
    )
    save(
        decoded_df.dropna(subset="reason").select(*topic_df.columns, "reason"),
        folder / "quarantine",
    )

    # Filter last, because invalid records still advance their partition's ordering time.
    messages_df = decoding.filter_accepted(
        with_ordering_time(decoded_df.drop("record_key", "payload"))
    )
    first_occurrence = F.min(struct(*BROKER_ORDER, "received_at", *fields)).alias(
        "first"
    )
    messages_df = materialize(
        messages_df.groupBy("digest").agg(first_occurrence).select("first.*")
    )

    totals = struct("count", "measuring")
    lagged_series = Series.over(messages_df, keys=["code"], order=BROKER_ORDER).scan(
        before=lag_fold(totals)
    )
    count_delta, sum_delta = (
        col(c).cast("bigint") - col("before")[c] for c in ("count", "measuring")
    )
    daily_df = lagged_series.rows.groupBy(
        "code", to_utc_date("received_at").alias("received_on")
    ).agg(
        count("*").alias("messages"),
        F.sum(when(count_delta > 0, count_delta).otherwise(0)).alias("added_count"),
        F.sum(when(count_delta > 0, wrap_int32(sum_delta)).otherwise(0)).alias(
            "added_measuring"
        ),
        max_by("location", struct(*BROKER_ORDER)).alias("location"),
    )
    return flatten_location(save(daily_df, folder / "daily_increments"))
