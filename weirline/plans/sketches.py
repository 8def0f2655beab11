"""Approximate network-wide aggregates using mergeable sketches with documented error bounds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from weirline.folders import resolve_output_folder
from weirline.functions.instants import to_utc_date
from weirline.operators.readings import is_valid_reading
from weirline.sinks.tables import save
from weirline.sources import stored

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 1_000

# 2**14 registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# This many counters bound the error of each count to 0.2% of all records.
TRACKED_STATIONS = 1_500
MERGE_FAN_IN = 256

# Midpoint between the share that must be reported (1%) and the share that must be excluded (0.5%).
HEAVY_HITTER_SHARE = 0.0075


def measuring_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily network-wide percentiles per label, with a rank error of at most 0.1%."""
    valid_df = stored.measurement_history(spark, data_dir).filter(is_valid_reading())
    estimates = percentile_approx(
        "measuring", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return valid_df.groupBy(
        "type_measuring", to_utc_date("date_measuring").alias("measured_on")
    ).agg(
        count("*").alias("readings"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def active_stations_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active stations per day and per trailing seven-day window.

    Saves one HyperLogLog sketch per day, so ``estimate_distinct_stations`` can query any date range
    without rescanning the log.
    """
    keyed_df = stored.measurement_log(spark, data_dir).filter(
        col("record_key").isNotNull()
    )
    # Hash the key first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("record_key"), DISTINCT_PRECISION)
    daily_df = keyed_df.groupBy(to_utc_date("received_at").alias("received_on")).agg(
        count("*").alias("records"), sketch.alias("stations")
    )
    daily_df = save(
        daily_df, resolve_output_folder(spark, output_dir) / "daily_stations"
    )
    is_same_day = col("days_later") == 0
    return (
        daily_df.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy(date_add("received_on", col("days_later")).alias("received_on"))
        .agg(
            F.max(when(is_same_day, col("records"))).alias("records"),
            F.max(when(is_same_day, hll_sketch_estimate("stations"))).alias(
                "stations_day"
            ),
            hll_sketch_estimate(hll_union_agg("stations")).alias("stations_week"),
        )
        .filter(col("records").isNotNull())
    )


def estimate_distinct_stations(
    daily_stations_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the estimated distinct ``stations`` count for an inclusive date range."""
    in_range_df = daily_stations_df.filter(
        col("received_on").between(start_date, end_date)
    )
    return in_range_df.agg(
        hll_sketch_estimate(hll_union_agg("stations")).alias("stations")
    )


def busiest_stations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stations: all with over 1% of the records, none with under 0.5%.

    The frequent-items sketch uses a fixed number of counters regardless of key cardinality, and
    its error bounds hold for any row order. Partial sketches are merged in two stages, so that no
    single task has to read them all.
    """
    keyed_df = stored.measurement_log(spark, data_dir).filter(
        col("record_key").isNotNull()
    )
    max_items = lit(TRACKED_STATIONS)
    sketch = call_function("approx_top_k_accumulate", col("record_key"), max_items)
    partial_sketches_df = (
        keyed_df.withColumn("part", spark_partition_id() % MERGE_FAN_IN)
        .groupBy("part")
        .agg(sketch.alias("sketch"), count("*").alias("records"))
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    # An empty log has no sketch. Grouping by a constant then gives no row, unlike a global aggregate.
    merged_df = partial_sketches_df.groupBy(lit(True)).agg(
        merged_sketch.alias("sketch"), F.sum("records").alias("total_records")
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return merged_df.select(
        inline(top_k).alias("code", "estimated_records"), "total_records"
    ).filter(col("estimated_records") > HEAVY_HITTER_SHARE * col("total_records"))
