"""Data quality audits covering dropped, altered or ignored data, and log integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    unix_millis,
    when,
)

from weirline import schemas
from weirline.frames import union_by_name
from weirline.functions.instants import HOUR_MS
from weirline.functions.json_patterns import mask_values
from weirline.functions.json_text import top_level_fields, with_text_fields
from weirline.functions.numbers import fits_int32, wrap_int32
from weirline.operators import decoding
from weirline.operators.balances import plan_arrival_slices, flow_value, with_totals
from weirline.operators.registry import get_valid_registry_records
from weirline.operators.series import Series, lag_fold, running_max
from weirline.sources import stored


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations missing from the enriched output, with status "unregistered" or "no_flow"."""
    flow_df = decoding.by_record_key(
        decoding.flow_records(stored.measurement_log(spark, data_dir))
    )
    registry_df = get_valid_registry_records(stored.registry_log(spark, data_dir))
    flow_counts_df = flow_df.groupBy("code").agg(count("*").alias("flow_records"))
    registry_counts_df = registry_df.groupBy("code").agg(
        count("*").alias("registry_records")
    )
    has_flow = col("flow_records") > 0
    is_registered = col("registry_records") > 0
    status = when(has_flow, "unregistered").otherwise("no_flow").alias("status")
    return (
        flow_counts_df.join(registry_counts_df, "code", "full")
        .fillna(0)
        .filter(has_flow != is_registered)
        .select("code", status, "flow_records", "registry_records")
    )


def balance_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each 32-bit balance's error from invalid values, truncation, clamping and overflow."""
    totals_df = with_totals(
        decoding.flow_records(stored.measurement_log(spark, data_dir))
    )
    in_range = fits_int32(flow_value())
    wide_sum = F.sum("total")
    return totals_df.groupBy("code").agg(
        count("*").alias("records"),
        count_if(col("value").isNull()).alias("junk_records"),
        count_if(~in_range).alias("clamped_records"),
        wide_sum.alias("wide_sum"),
        wrap_int32(wide_sum).alias("stored_sum"),
        (wrap_int32(wide_sum) != wide_sum).alias("wrapped"),
        F.sum(when(in_range, F.abs(flow_value() % 1)).otherwise(0.0)).alias(
            "lost_fractions"
        ),
    )


def balance_log_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each station's published count increments, repeats, decreases or skips."""

    def extract_counts(log_df: DataFrame) -> DataFrame:
        valid_df = decoding.filter_accepted(decoding.decode_balances(log_df))
        return valid_df.select("code", "log_offset", "count").dropna()

    log_df = stored.balance_log(spark, data_dir)
    series = Series.over(
        log_df,
        keys=["code"],
        order=["log_offset"],
        prepare=extract_counts,
        is_costly=True,
    )
    lagged_df = series.scan(count_before=lag_fold(col("count"))).rows
    delta = col("count").cast("bigint") - col("count_before")
    return lagged_df.groupBy("code").agg(
        count("*").alias("records"),
        count_if(delta == 1).alias("advances"),
        count_if(delta == 0).alias("repeats"),
        count_if(delta < 0).alias("rewinds"),
        count_if(delta > 1).alias("skips"),
        F.sum(greatest(delta - 1, lit(0))).alias("missed_updates"),
    )


def key_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatched pairs of record key and payload code. Balances use only the record key."""
    parsed_df = with_text_fields(
        stored.measurement_log(spark, data_dir), ["code", "type_measuring"]
    )
    mismatched_df = parsed_df.filter(
        col("is_object") & ~col("record_key").eqNullSafe(col("code"))
    )
    return mismatched_df.groupBy("record_key", "code").agg(
        count("*").alias("records"),
        count_if(col("type_measuring") == schemas.FLOW).alias("q_records"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )


def label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measurements per exact label, flagging variants such as "Ph" that both feeds miss."""
    decoded_df = decoding.decode_measurements(stored.measurement_log(spark, data_dir))
    label = col("type_measuring")
    near_matches = (
        when(label.rlike(rf"(?i)\A *{canonical} *\z") & (label != canonical), canonical)
        for canonical in (schemas.FLOW, schemas.PH)
    )
    return (
        decoded_df.filter("is_object")
        .groupBy(label)
        .agg(
            count("*").alias("records"),
            count_distinct("record_key").alias("stations"),
            count_if(col("value") > schemas.PH_LIMIT).alias("above_seven"),
        )
        .withColumn("resembles", coalesce(*near_matches))
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each log's top-level fields, with their JSON types and offset ranges.

    Messages are first grouped by payload structure, so each distinct structure is parsed only once.
    """
    log_dfs = (
        stored.read_log(spark, data_dir, name).withColumn("source_log", lit(name))
        for name in schemas.LOGS
    )
    structures_df = (
        union_by_name(*log_dfs)
        .groupBy("source_log", mask_values(col("payload")).alias("payload"))
        .agg(
            count("*").alias("records"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
        )
    )
    return (
        with_text_fields(structures_df, [])
        .filter("is_object")
        .select("*", inline(top_level_fields(col("payload"))))
        .groupBy("source_log", "field_name", "json_kind")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order and late measurements per station, with the maximum lag and delay."""
    log_df = stored.measurement_log(spark, data_dir)
    event_time_ms = col("epoch_ms")
    events_df = decoding.by_record_key(decoding.decode_measurements(log_df)).filter(
        event_time_ms.isNotNull()
    )
    events_df = events_df.select("code", "log_offset", event_time_ms, "received_at")
    series = Series.of(events_df, plan_arrival_slices(log_df), is_costly=True)
    arrivals_df = series.scan(latest_ms=running_max(event_time_ms)).rows
    lag_ms = col("latest_ms") - event_time_ms
    delay_ms = unix_millis("received_at") - event_time_ms
    return arrivals_df.groupBy("code").agg(
        count("*").alias("records"),
        count_if(lag_ms > 0).alias("out_of_order"),
        F.max(lag_ms).alias("max_behind_ms"),
        count_if(delay_ms > HOUR_MS).alias("over_an_hour"),
        F.max(delay_ms).alias("max_delay_ms"),
    )
