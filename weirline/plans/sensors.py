"""Detect events in the measurement history: pH episodes, outages, outliers and stuck sensors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    struct,
    timestamp_micros,
    when,
)

from weirline import schemas
from weirline.functions.instants import HOUR_US
from weirline.operators.readings import (
    SENSOR_KEY,
    build_sensor_series,
    usable_rows,
    with_median_and_mad,
)
from weirline.operators.series import Series, lead_fold, running_max
from weirline.sources import stored

# Three standard deviations of a normal distribution, in median absolute deviations.
OUTLIER_MAD_THRESHOLD = 4.4478


def high_ph_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive pH readings above the limit, with their peak and recovery timestamp."""
    is_high = col("measuring") > schemas.PH_LIMIT
    series = build_sensor_series(
        stored.measurement_history(spark, data_dir), [schemas.PH]
    )
    high_readings = series.with_runs(is_high, ahead=col("at_us")).rows.filter(is_high)
    episodes = _summarise_runs(
        high_readings,
        F.max("measuring").alias("peak"),
        timestamp_micros(F.max("after_run")).alias("recovered_at"),
    )
    return episodes.select(
        "first_reading_id",
        "code",
        "started_at",
        "ended_at",
        "readings",
        "peak",
        "recovered_at",
    )


def stuck_sensors(
    spark: SparkSession, data_dir: str, min_readings: int = 6
) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values from a sensor."""
    series = build_sensor_series(stored.measurement_history(spark, data_dir))
    runs = series.with_runs(col("measuring"), ahead=col("at_us")).rows
    repeated_readings = runs.filter(~(col("opens_run") & col("closes_run")))
    return (
        _summarise_runs(repeated_readings, F.max("measuring").alias("measuring"))
        .filter(col("readings") >= min_readings)
        .select(
            "first_reading_id",
            *SENSOR_KEY,
            "measuring",
            "started_at",
            "ended_at",
            "readings",
        )
    )


def high_ph_flow_asof(
    spark: SparkSession, data_dir: str, max_age_us: int = 6 * HOUR_US
) -> DataFrame:
    """As-of join each high-pH reading to its station's latest flow reading within ``max_age_us``."""

    def prepare_readings(history: DataFrame) -> DataFrame:
        is_ph = col("type_measuring") == schemas.PH
        readings = usable_rows(history, [schemas.FLOW, schemas.PH])
        readings = readings.filter(~is_ph | (col("measuring") > schemas.PH_LIMIT))
        return readings.withColumn("is_ph", is_ph.cast("int")).drop("type_measuring")

    series = Series.over(
        stored.measurement_history(spark, data_dir),
        keys=["code"],
        order=["at_us", "is_ph", "reading_id"],
        prepare=prepare_readings,
    )
    flow = when(col("is_ph") == 0, struct("at_us", "reading_id", "measuring"))
    ph_with_flow = (
        series.distinct()
        .scan(last_flow=running_max(flow))
        .rows.filter(col("is_ph") == 1)
    )
    matched_flow = when(
        col("at_us") - col("last_flow.at_us") <= max_age_us, col("last_flow")
    )
    return ph_with_flow.select(
        "reading_id",
        "code",
        timestamp_micros("at_us").alias("date_measuring"),
        col("measuring").alias("ph"),
        matched_flow["reading_id"].alias("flow_reading_id"),
        timestamp_micros(matched_flow["at_us"]).alias("flow_measured_at"),
        matched_flow["measuring"].alias("flow"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages: gaps exceeding both one hour and three times the sensor's median interval."""
    history = stored.measurement_history(spark, data_dir)
    gaps = (
        Series.over(
            history,
            keys=SENSOR_KEY,
            order=["at_us"],
            prepare=usable_rows,
            is_costly=True,
        )
        .merge_ties(count("*").alias("rows"))
        .scan(next_us=lead_fold(col("at_us")))
        .with_columns(gap_us=col("next_us") - col("at_us"))
        .with_lower_median("usual_gap_us", "gap_us")
    )
    threshold_us = greatest(lit(HOUR_US), 3 * col("usual_gap_us"))
    return gaps.rows.filter(col("gap_us") > threshold_us).select(
        *SENSOR_KEY,
        timestamp_micros("at_us").alias("gap_start"),
        timestamp_micros("next_us").alias("gap_end"),
        "usual_gap_us",
    )


def measurement_outliers(
    spark: SparkSession, data_dir: str, min_readings: int = 10
) -> DataFrame:
    """Detect spikes and drop-outs using each sensor's median and median absolute deviation (MAD)."""
    readings = with_median_and_mad(
        build_sensor_series(stored.measurement_history(spark, data_dir))
    )
    mad = col("spread")
    has_baseline = (col("centre_of") >= min_readings) & (mad > 0)
    return readings.rows.filter(
        has_baseline & (col("deviation") > OUTLIER_MAD_THRESHOLD * mad)
    ).select(
        "reading_id",
        *SENSOR_KEY,
        timestamp_micros("at_us").alias("date_measuring"),
        "measuring",
        "centre",
        "spread",
    )


def _summarise_runs(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupBy(*SENSOR_KEY, "run_no").agg(
        F.max(when(col("opens_run"), col("reading_id"))).alias("first_reading_id"),
        timestamp_micros(F.min("at_us")).alias("started_at"),
        timestamp_micros(F.max("at_us")).alias("ended_at"),
        count("*").alias("readings"),
        *aggregates,
    )
