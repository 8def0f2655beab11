"""Jobs for current and historical station positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from weirline.operators import enrichment, registry
from weirline.operators.decoding import decode_high_ph_records
from weirline.operators.series import Series, running_max
from weirline.sources import stored


def registry_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest registry record by log offset."""
    return registry.to_registry_rows(
        registry.get_latest_positions(stored.registry_log(spark, data_dir))
    )


def registry_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station's current position, returning numeric coordinates or a failure status."""
    positions = registry.get_latest_positions(stored.registry_log(spark, data_dir))
    return registry.validate_positions(positions)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station positions, with the offset range of each version.

    Consecutive records with the same position belong to one version; reverting to an earlier
    position starts a new one.
    """
    series = Series.over(
        stored.registry_log(spark, data_dir),
        keys=["code"],
        order=["log_offset"],
        prepare=lambda log: registry.get_valid_registry_records(log).drop(
            "record_key", "payload"
        ),
        is_costly=True,
    )
    versions = series.with_runs(
        struct("latitude", "longitude"), ahead=col("log_offset")
    )
    version_no = col("run_no").alias("version_no")
    return versions.rows.groupBy("code", version_no, "latitude", "longitude").agg(
        F.min("log_offset").alias("from_offset"),
        F.max("after_run").alias("to_offset"),
        F.max(when(col("opens_run"), col("received_at"))).alias("first_received_at"),
        count("*").alias("records"),
    )


def high_ph_location_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each high-pH measurement to its station's registered position at ``received_at``.

    Both logs are merged into one series per station to avoid join fan-out: each measurement is
    matched to at most one registry record.
    """
    measurement_log = stored.measurement_log(spark, data_dir)
    registry_log = stored.registry_log(spark, data_dir)
    alerts = decode_high_ph_records(measurement_log).withColumn(
        "code", col("record_key")
    )
    merged = enrichment.interleave_logs(
        alerts, registry.get_valid_registry_records(registry_log), "value"
    )
    series = Series.of(
        merged,
        enrichment.plan_update_slices(measurement_log, registry_log),
        is_costly=True,
    )
    return (
        series.scan(then=running_max(col("position")))
        .rows.filter(enrichment.is_measurement())
        .select(
            "log_offset",
            "code",
            col("value").alias("ph"),
            col("then.log_offset").alias("registry_offset"),
            *registry.coordinate_columns("then"),
        )
    )
