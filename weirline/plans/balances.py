"""Batch jobs that compute flow balances from stored logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from weirline.folders import resolve_output_folder
from weirline.functions.instants import to_utc_date
from weirline.operators import balances, enrichment
from weirline.operators.decoding import (
    decode_balances,
    decode_measurements,
    flow_records,
)
from weirline.operators.registry import get_latest_positions, get_valid_registry_records
from weirline.sinks.tables import save
from weirline.sources import stored


def flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, integer sum and latest event time of each station's flow measurements."""
    return balances.compute_current_balances(
        flow_records(stored.measurement_log(spark, data_dir))
    )


def balance_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a balance per station and measurement type, including types other than flow."""
    decoded_df = decode_measurements(stored.measurement_log(spark, data_dir))
    complete_df = decoded_df.dropna(subset=["type_measuring", "measuring", "epoch_ms"])
    return balances.compute_current_balances(complete_df, "type_measuring")


def flow_balance_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow balances after deduplicating messages.

    Duplicates have an identical key and payload. Only the payload's SHA-256 digest is shuffled.
    """
    digest = unhex(sha2("payload", 256)).alias("digest")
    return (
        balances.with_totals(flow_records(stored.measurement_log(spark, data_dir)))
        .groupBy("code", digest, *balances.TOTALS_COLUMNS)
        .agg((count("*") - 1).alias("repeats"))
        .groupBy("code")
        .agg(*balances.totals_aggregates(), F.sum("repeats").alias("repeats_removed"))
        .select("code", *balances.balance_columns(), "repeats_removed")
    )


def flow_balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's running balance after every flow measurement, in arrival order."""
    log_df = stored.measurement_log(spark, data_dir)
    slices = balances.plan_arrival_slices(log_df)
    return balances.balance_changelog(flow_records(log_df), slices, is_costly=True)


def balance_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's closing balance for every UTC day that flow measurements arrived."""
    daily_df = (
        balances.with_totals(flow_records(stored.measurement_log(spark, data_dir)))
        .groupBy("code", to_utc_date("received_at").alias("received_on"))
        .agg(*balances.totals_aggregates())
    )
    # No skew handling is needed: even a hot station has only one row per day here.
    running_window = Window.partitionBy("code").orderBy("received_on")
    daily_cols = ["code", "received_on", col("records").alias("day_records")]
    closing_df = daily_df.select(
        *daily_cols, *balances.totals_aggregates(running_window)
    )
    return closing_df.select(
        "code", "received_on", "day_records", *balances.balance_columns()
    )


def balance_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest published balance from the balance log, by arrival order."""
    return balances.get_latest_balances(
        decode_balances(stored.balance_log(spark, data_dir))
    )


def enriched_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write flow balances enriched with each station's current location as a nested struct."""
    positions_df = get_latest_positions(stored.registry_log(spark, data_dir))
    enriched_df = enrichment.enrich(flow_balance(spark, data_dir), positions_df)
    saved_df = save(enriched_df, resolve_output_folder(spark, output_dir) / "enriched")
    return enrichment.flatten_location(saved_df)


def enriched_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay flow and registry updates in time order, returning the enriched balance after each."""
    log_df = stored.measurement_log(spark, data_dir)
    registry_df = stored.registry_log(spark, data_dir)
    updates_df = enrichment.build_station_updates(
        flow_records(log_df), get_valid_registry_records(registry_df)
    )
    slices = enrichment.plan_update_slices(log_df, registry_df)
    changelog_df = enrichment.build_enriched_changelog(
        updates_df, slices, is_costly=True
    )
    return enrichment.flatten_location(changelog_df.drop(*enrichment.PROGRESS_COLUMNS))
