"""Streams that alert operators to high pH and silent stations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    lit,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from weirline import schemas
from weirline.frames import cached, create_single_row_df, union_by_name
from weirline.functions.instants import DAY_US, HOUR_MS, SECOND_US
from weirline.functions.numbers import floor_div
from weirline.operators.decoding import by_record_key, decode_high_ph_records
from weirline.operators.registry import (
    coordinate_columns,
    get_latest_positions,
    get_valid_registry_records,
)
from weirline.operators.skew import Slices, salted_lookup_join
from weirline.streaming.job import StreamJob, StreamSettings

ALERT_SCHEMA = (
    "log_offset bigint, code string, ph double, date_measuring string, registered boolean, "
    "lat string, lon string"
)
SESSION_SCHEMA = (
    "code string, started_at timestamp, ended_at timestamp, records bigint, peak double"
)
LAST_SEEN_SCHEMA = "code string, last_heard_at timestamp, registered boolean"
SILENT_STATION_SCHEMA = "code string, last_heard_at timestamp"


def high_ph_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Enrich each high-pH measurement with its station's registered location as of job start."""
    job = StreamJob("high_ph_alerts", spark, data_dir, output_dir, settings)
    feed = job.feed("alerts", ALERT_SCHEMA)
    positions = get_latest_positions(job.whole_log(schemas.REGISTRY_LOG))

    def write_batch(alerts: DataFrame, version: int) -> None:
        with cached(alerts):
            slices = Slices.find(alerts, keys=["code"])
            enriched = salted_lookup_join(
                alerts, positions, slices, spread_by="log_offset", how="left"
            )
            is_registered = col("position").isNotNull().alias("registered")
            feed.append(
                enriched.select("*", is_registered, *coordinate_columns()), version
            )

    high_ph = decode_high_ph_records(job.log(schemas.MEASUREMENT_LOG))
    high_ph = high_ph.selectExpr(
        "log_offset", "record_key AS code", "value AS ph", "date_measuring"
    )
    with cached(positions):
        job.run(high_ph, write_batch)
    return feed.read()


def high_ph_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
    gap_ms: int = 6 * HOUR_MS,
) -> DataFrame:
    """Sessionize each station's high-pH measurements to produce one alert per burst.

    A gap longer than ``gap_ms`` ends a session. A late record can merge two sessions into one that
    replaces both, an update that Spark's ``session_window`` cannot emit.
    """
    job = StreamJob("high_ph_sessions", spark, data_dir, output_dir, settings)
    table = job.table("sessions", SESSION_SCHEMA, "code", "started_at")

    def write_batch(alerts: DataFrame, version: int) -> None:
        # Records in a gap-sized bucket share a session, so pre-aggregate to reduce hot keys to few rows.
        partial_sessions = alerts.groupBy(
            "code", floor_div(col("epoch_ms"), gap_ms)
        ).agg(
            timestamp_millis(F.min("epoch_ms")).alias("started_at"),
            timestamp_millis(F.max("epoch_ms")).alias("ended_at"),
            count("*").alias("records"),
            F.max("value").alias("peak"),
        )
        with cached(partial_sessions.select(table.columns)) as incoming:
            existing = table.read(version - 1, incoming.select("code"))
            table.upsert(_compute_session_changes(incoming, existing, gap_ms), version)

    high_ph = by_record_key(decode_high_ph_records(job.log(schemas.MEASUREMENT_LOG)))
    job.run(high_ph.select("code", "epoch_ms", "value").dropna(), write_batch)
    return table.read()


def silent_stations_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
    patience_us: int = DAY_US,
    sweep_us: int = 600 * SECOND_US,
) -> DataFrame:
    """Maintain a table of registered stations that have sent nothing for more than ``patience_us``.

    Any message counts as a heartbeat and removes its station from the table immediately. "Now" is
    the time of the latest message in the log. Detecting newly silent stations requires a full scan
    of the stations, so a live stream only checks each time "now" has advanced by ``sweep_us``.
    """
    job = StreamJob("silent_stations", spark, data_dir, output_dir, settings)
    last_seen = job.table("last_heard", LAST_SEEN_SCHEMA, "code")
    silent = job.table("silent", SILENT_STATION_SCHEMA, "code")
    clock = job.feed("clock", "now_us bigint, swept_us bigint")
    last_seen_us = unix_micros("last_heard_at")

    def is_silent(now_us: int | None) -> Column:
        is_timed_out = (
            lit(False) if now_us is None else last_seen_us < now_us - patience_us
        )
        return last_seen_us.isNull() | is_timed_out

    def write_batch(batch: DataFrame, version: int) -> None:
        previous_now_us, last_scan_us = clock.read_previous(version).first() or (
            None,
            None,
        )
        with cached(batch) as changed:
            last_seen.upsert(changed, version)
            (now_us,) = changed.agg(
                greatest(F.max(last_seen_us), lit(previous_now_us))
            ).first()
            if (
                not job.settings.is_live
                or last_scan_us is None
                or now_us >= last_scan_us + sweep_us
            ):
                newly_silent = last_seen.read(version).filter(
                    is_silent(now_us) & ~is_silent(last_scan_us)
                )
                changed, last_scan_us = (
                    union_by_name(changed, newly_silent).distinct(),
                    now_us,
                )
            registered = changed.filter("registered")
            silent.upsert(registered.withColumn("deleted", ~is_silent(now_us)), version)
        clock.replace(
            create_single_row_df(spark, now_us=now_us, swept_us=last_scan_us), version
        )

    # Null-key messages form one group that matches no station but still advances the clock.
    station_events = union_by_name(
        job.log(schemas.MEASUREMENT_LOG).selectExpr(
            "record_key AS code", "received_at"
        ),
        get_valid_registry_records(job.log(schemas.REGISTRY_LOG)).selectExpr(
            "code", "true AS registered"
        ),
    )
    stations = station_events.groupBy("code").agg(
        F.max("received_at").alias("last_heard_at"),
        bool_or("registered").alias("registered"),
    )
    job.run(stations, write_batch, "update")
    now_us = clock.read_latest().select("now_us").scalar()
    return silent.read().withColumn(
        "silent_seconds", floor_div(now_us - last_seen_us, SECOND_US)
    )


def _compute_session_changes(
    incoming: DataFrame, existing: DataFrame, gap_ms: int
) -> DataFrame:
    """Return new and extended sessions, plus the sessions they supersede marked as ``deleted``."""
    combined = union_by_name(
        incoming.withColumn("is_new", lit(True)),
        existing.withColumn("is_new", lit(False)),
    )
    station_window = Window.partitionBy("code").orderBy("started_at", "is_new")
    previous_max_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_max_end.isNull() | (
        unix_millis("started_at") - unix_millis(previous_max_end) > gap_ms
    )
    session_start = F.max(when(col("opens"), col("started_at"))).over(station_window)
    session_window = Window.partitionBy("code", "session_start")
    return (
        combined.withColumn("opens", is_session_start)
        .withColumn("session_start", session_start)
        .select(
            "code",
            "started_at",
            F.max("ended_at").over(session_window).alias("ended_at"),
            F.sum("records").over(session_window).alias("records"),
            F.max("peak").over(session_window).alias("peak"),
            (col("opens") & bool_or("is_new").over(session_window)).alias("changed"),
            (~col("is_new") & (col("started_at") > col("session_start"))).alias(
                "deleted"
            ),
        )
        .filter("changed OR deleted")
    )
