"""Streaming aggregations by station and UTC hour of measurement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, unix_millis, when

from weirline import schemas
from weirline.frames import cached, union_by_name
from weirline.functions.instants import DAY_MS, HOUR_MS, truncate_to_hour
from weirline.functions.json_patterns import might_contain_string
from weirline.operators.balances import flow_value, with_totals
from weirline.operators.decoding import (
    filter_accepted,
    decode_labelled,
    flow_records,
    is_flow_record,
    is_high_ph,
)
from weirline.session import run_concurrently
from weirline.sinks.tables import RETAINED_VERSIONS, route_to_feeds
from weirline.sources.replay import ReplayOrder
from weirline.streaming.clock import QuorumClock
from weirline.streaming.job import StreamJob, StreamSettings

HOURLY_KEY = ("code", "hour_start")
HOURLY_FLOW_SCHEMA = (
    "code string, hour_start timestamp, records bigint, total bigint, peak double"
)
HOURLY_ALERT_SCHEMA = (
    "code string, hour_start timestamp, high_ph_records bigint, peak_ph double, "
    "flow_records bigint, flow_total bigint"
)


def flow_hourly_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Maintain hourly flow aggregates per station. A late record updates its hour's aggregate."""
    job = StreamJob("flow_hourly", spark, data_dir, output_dir, settings)
    table = job.table("flow_hours", HOURLY_FLOW_SCHEMA, *HOURLY_KEY)
    hourly_stats = _aggregate_hourly(
        _to_hourly_rows(flow_records(job.log(schemas.MEASUREMENT_LOG)))
    )
    job.run(hourly_stats, table.upsert, "update")
    return table.read()


def high_ph_flow_hours_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Maintain the station-hours with both high pH and flow, to show how much water an alert affects.

    Both feeds are aggregated together by station and hour, which avoids a record-level join.
    """
    job = StreamJob("high_ph_flow_hours", spark, data_dir, output_dir, settings)
    table = job.table("alert_hours", HOURLY_ALERT_SCHEMA, *HOURLY_KEY)
    decoded = decode_labelled(
        job.log(schemas.MEASUREMENT_LOG), schemas.FLOW, schemas.PH
    )
    flow_or_high_ph = decoded.filter(
        (is_flow_record() | is_high_ph()) & col("epoch_ms").isNotNull()
    )
    is_ph = col("type_measuring") == schemas.PH
    hourly_stats = (
        _to_hourly_rows(flow_or_high_ph)
        .groupBy(*HOURLY_KEY)
        .agg(
            count_if(is_ph).alias("high_ph_records"),
            F.max(when(is_ph, col("value"))).alias("peak_ph"),
            count_if(~is_ph).alias("flow_records"),
            F.sum(when(~is_ph, col("total"))).alias("flow_total"),
        )
        .filter((col("high_ph_records") > 0) & (col("flow_records") > 0))
    )
    job.run(hourly_stats, table.upsert, "update")
    return table.read()


def flow_hourly_closing_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
    grace_ms: int = 2 * HOUR_MS,
    horizon_ms: int = 7 * DAY_MS,
    quorum_stations: int = 3,
    quorum_percent: int = 5,
) -> DataFrame:
    """Publish each station's hourly flow aggregate once, after the window's grace period expires.

    The stream clock advances to an hour once a quorum of stations has reported in it, and only open
    windows are kept between batches. A watermark would also bound the state, but a single sender
    can advance it, and it drops records silently. Here they go to the ``diverted`` feed: as "late"
    if the clock or their ``received_at`` has reached the window's close time, and as "early" if the
    window starts more than ``grace_ms`` after ``received_at`` or ``horizon_ms`` after the clock.
    """
    order = ReplayOrder(
        is_wanted=lambda: might_contain_string(col("payload"), [schemas.FLOW])
    )
    job = StreamJob("flow_hourly_closing", spark, data_dir, output_dir, settings, order)
    closed_hours = job.feed("closed_hours", HOURLY_FLOW_SCHEMA)
    open_hours = job.feed("open_hours", HOURLY_FLOW_SCHEMA)
    diverted = job.feed("diverted", f"{schemas.LOG_SCHEMA}, reason string")
    clock = QuorumClock(job, quorum_stations, quorum_percent)

    received_ms = unix_millis("received_at")
    start_ms = unix_millis("hour_start")
    close_ms = start_ms + HOUR_MS + grace_ms
    clock_ms = col("clock_ms")
    reason = when(close_ms <= greatest(received_ms, clock_ms), "late")
    reason = reason.when(
        start_ms > least(received_ms + grace_ms, clock_ms + horizon_ms), "early"
    )

    def write_batch(flow: DataFrame, version: int) -> None:
        with cached(flow):
            ticks = clock.advance(flow, version)
            records = ticks.read_off(flow).withColumn("reason", reason)
            hourly_stats = _aggregate_hourly(
                union_by_name(
                    filter_accepted(records), open_hours.read_previous(version)
                )
            )
            routes = {
                closed_hours: close_ms <= ticks.times_ms[-1],
                open_hours: lit(True),
            }
            run_concurrently(
                spark,
                lambda: diverted.append(records.dropna(subset="reason"), version),
                lambda: route_to_feeds(hourly_stats, routes, version),
            )
        open_hours.expire([version - RETAINED_VERSIONS])

    flow = _to_hourly_rows(flow_records(job.log(schemas.MEASUREMENT_LOG)))
    job.run(flow.select(*closed_hours.columns, *diverted.columns), write_batch)
    return closed_hours.read()


def _to_hourly_rows(measurements: DataFrame) -> DataFrame:
    """Convert each keyed measurement to a single-record hourly aggregate."""
    columns = {"hour_start": truncate_to_hour(col("epoch_ms")), "peak": flow_value()}
    return with_totals(measurements).withColumns(columns)


def _aggregate_hourly(hourly_rows: DataFrame) -> DataFrame:
    return hourly_rows.groupBy(*HOURLY_KEY).agg(
        F.sum("records").alias("records"),
        F.sum("total").alias("total"),
        F.max("peak").alias("peak"),
    )
