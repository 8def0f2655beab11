"""Jobs that decode, validate, route and encode messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from weirline import schemas
from weirline.folders import resolve_output_folder
from weirline.frames import union_by_name
from weirline.functions.instants import format_instant_ms
from weirline.functions.numbers import truncate_and_clamp_int32
from weirline.operators import decoding
from weirline.operators.balances import (
    compute_current_balances,
    flow_value,
    get_latest_balances,
)
from weirline.operators.encoding import encode_balances, encode_enriched
from weirline.operators.enrichment import enrich, flatten_location
from weirline.operators.registry import get_latest_positions
from weirline.sinks.tables import Feed, route_to_feeds, save
from weirline.sources import stored


def measurement_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed measurements with the numeric and timestamp conversions used for balances."""
    decoded = decoding.decode_measurements(
        stored.measurement_log(spark, data_dir), "code"
    )
    value = when(col("measuring").isNotNull(), flow_value())
    return decoded.filter("is_object").select(
        "log_offset",
        "record_key",
        "code",
        "type_measuring",
        value.alias("value_double"),
        truncate_and_clamp_int32(value).alias("value_int"),
        "epoch_ms",
        format_instant_ms(col("epoch_ms")).alias("instant_text"),
    )


def registry_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode registry records into typed rows, with a status flagging null or malformed payloads."""
    decoded = decoding.decode_registry(stored.registry_log(spark, data_dir))
    status = _decode_status(col("is_object"))
    return decoded.select("log_offset", "record_key", status, *schemas.REGISTRY_FIELDS)


def balance_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode balance records into typed rows, marking those that overflow int32 as malformed."""
    decoded = decoding.decode_balances(stored.balance_log(spark, data_dir))
    is_valid = col("is_object") & col("numbers_fit")
    fields = (when(is_valid, col(name)).alias(name) for name in schemas.BALANCE_FIELDS)
    return decoded.select("log_offset", _decode_status(is_valid), *fields)


def load_enriched_messages(
    messages: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Decode a log of enriched messages into typed rows, with the location flattened.

    Malformed messages and those with unknown fields are quarantined.
    """
    folder = resolve_output_folder(messages.sparkSession, output_dir)
    enriched_feed = Feed(
        folder / "enriched", f"log_offset bigint, {schemas.ENRICHED_SCHEMA}"
    )
    is_rejected = col("reason").isNotNull()
    routes = {
        enriched_feed: ~is_rejected,
        Feed(folder / "quarantine", schemas.QUARANTINE_SCHEMA): is_rejected,
    }
    decoded = decoding.drop_accepted_payloads(decoding.decode_enriched(messages))
    return flatten_location(
        enriched_feed.read_version(_route_to_new_version(decoded, routes))
    )


def record_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine invalid records from all three logs, with their rejection reasons.

    If ``strict``, fail on an invalid record instead, reporting its log and offset.
    """
    logs = {name: stored.read_log(spark, data_dir, name) for name in schemas.LOGS}
    rejected = decoding.get_quarantine_records(logs)
    if strict:
        rejected = decoding.fail_on_rejected(rejected)
    return save(rejected, resolve_output_folder(spark, output_dir) / "quarantine")


def measurement_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log into the flow feed, the high-pH feed and the quarantine, in one pass."""
    folder = resolve_output_folder(spark, output_dir)
    feeds = {
        name: Feed(folder / f"{name}_feed", schemas.RECORD_SCHEMA)
        for name in ("flow", "high_ph")
    }
    routes = {
        Feed(folder / "quarantine", schemas.QUARANTINE_SCHEMA): col(
            "reason"
        ).isNotNull(),
        feeds["flow"]: decoding.is_flow_record(),
        feeds["high_ph"]: decoding.is_high_ph(),
    }
    log = decoding.prefilter_by_label(
        stored.measurement_log(spark, data_dir), schemas.FLOW, schemas.PH
    )
    version = _route_to_new_version(decoding.decode_measurements(log), routes)
    outputs = (
        feed.read_version(version).withColumn("feed", lit(name))
        for name, feed in feeds.items()
    )
    return union_by_name(*outputs).select("log_offset", "feed", "record_key", "payload")


def balance_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each station's current flow balance as a keyed JSON message."""
    balances = compute_current_balances(
        decoding.flow_records(stored.measurement_log(spark, data_dir))
    )
    return save(
        encode_balances(balances),
        resolve_output_folder(spark, output_dir) / "balance_messages",
    )


def enriched_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each station's latest published balance, with its location, as a keyed JSON message."""
    balances = get_latest_balances(
        decoding.decode_balances(stored.balance_log(spark, data_dir))
    )
    enriched = enrich(
        balances, get_latest_positions(stored.registry_log(spark, data_dir))
    )
    return save(
        encode_enriched(enriched),
        resolve_output_folder(spark, output_dir) / "enriched_messages",
    )


def _decode_status(is_valid: Column) -> Column:
    status = (
        when(col("payload").isNull(), "null")
        .when(is_valid, "ok")
        .otherwise("malformed")
    )
    return status.alias("status")


def _route_to_new_version(df: DataFrame, routes: dict[Feed, Column]) -> int:
    """Route rows to the feeds under the next version unused by any of them, and return that version."""
    version = max((v for feed in routes for v in feed.versions()), default=-1) + 1
    route_to_feeds(df, routes, version)
    return version
