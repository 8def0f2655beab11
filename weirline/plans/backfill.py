"""Backfill historical readings into a measurement log that the application can consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_micros,
    to_json,
    when,
    zeroifnull,
)

from weirline import schemas
from weirline.folders import resolve_output_folder
from weirline.frames import materialize, union_by_name
from weirline.functions.instants import format_instant_us
from weirline.functions.numbers import INT64_MIN, is_finite
from weirline.operators.encoding import decode_trusted_messages
from weirline.operators.readings import usable_rows
from weirline.operators.series import Series, running_sum
from weirline.sinks.tables import Feed, save
from weirline.sources import stored

BACKFILL_SCHEMA = f"{schemas.LOG_SCHEMA}, reading_id bigint, place bigint"


def history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each historical reading once as a keyed message, in event-time order per station.

    The output directory can be used as the application's input. ``place`` is the per-station
    sequence number. Reruns are incremental and append only new readings after the existing ones.
    Invalid rows are quarantined.
    """
    output_path = resolve_output_folder(spark, output_dir)
    history_df = stored.measurement_history(spark, data_dir)
    save(_get_rejected_rows(history_df), output_path / "quarantine")
    feed = Feed(output_path / f"{schemas.MEASUREMENT_LOG}.parquet", BACKFILL_SCHEMA)
    version = max(feed.versions(), default=-1) + 1

    readings_df = usable_rows(history_df).withColumn("messages", lit(1))
    first_offset = 0
    if version:
        existing_df = feed.read().withColumnRenamed("record_key", "code")
        first_offset = existing_df.agg(zeroifnull(F.max("log_offset") + 1)).first()[0]
        seed_df = existing_df.groupBy("code").agg(count("*").alias("messages"))
        seed_df = seed_df.withColumns(
            dict.fromkeys(["at_us", "reading_id"], lit(INT64_MIN))
        )
        new_df = readings_df.distinct().join(existing_df, "reading_id", "anti")
        readings_df = materialize(union_by_name(new_df, seed_df))
    series = Series.over(
        readings_df, keys=["code"], order=["at_us", "reading_id"]
    ).distinct()
    numbered_df = series.scan(place=running_sum(col("messages"))).rows.dropna(
        subset="measuring"
    )
    feed.append(_to_log_records(numbered_df, first_offset), version)

    payload_schema = "date_measuring string, type_measuring string, measuring double"
    return decode_trusted_messages(
        feed.read(), payload_schema, "reading_id", "record_key", "place", "payload"
    )


def _to_log_records(readings_df: DataFrame, first_offset: int) -> DataFrame:
    """Convert readings to log records in event-time order.

    Offsets are not contiguous, so tasks can assign them without coordination.
    """
    event_time = format_instant_us(col("at_us")).alias("date_measuring")
    return readings_df.orderBy("at_us", "reading_id").select(
        (monotonically_increasing_id() + first_offset).alias("log_offset"),
        col("code").alias("record_key"),
        to_json(struct("code", event_time, "type_measuring", "measuring")).alias(
            "payload"
        ),
        timestamp_micros("at_us").alias("received_at"),
        "reading_id",
        "place",
    )


def _get_rejected_rows(history_df: DataFrame) -> DataFrame:
    reason = (
        when(col("code").isNull(), "missing_code")
        .when(col("type_measuring").isNull(), "missing_label")
        .when(col("date_measuring").isNull(), "missing_date")
        .when(col("measuring").isNull(), "missing_measuring")
        .when(~is_finite(col("measuring")), "bad_number")
    )
    return history_df.withColumn("reason", reason).dropna(subset="reason").distinct()
