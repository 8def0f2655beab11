"""Batch jobs that compute aggregates and time series from the measurement history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stddev_samp,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from weirline import schemas
from weirline.frames import top_n_per_key
from weirline.functions.instants import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    date_from_epoch_days,
    date_from_epoch_us,
)
from weirline.functions.numbers import floor_div
from weirline.operators.readings import (
    interpolate_flow,
    flow_rows,
    build_flow_intervals,
    usable_rows,
)
from weirline.operators.registry import coordinate_columns, get_latest_positions
from weirline.operators.series import Series, running_sum, sum_after
from weirline.sources import stored

MAX_BRIDGED_GAP_US = 12 * HOUR_US


def measurement_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics by measurement type, per station and network-wide (null code)."""
    readings_df = usable_rows(stored.measurement_history(spark, data_dir)).distinct()
    network_keys = ["measured_on", "type_measuring"]
    station_keys = [*network_keys, "code"]
    return (
        readings_df.withColumn("measured_on", date_from_epoch_us(col("at_us")))
        .groupingSets([station_keys, network_keys], *station_keys)
        .agg(
            count("*").alias("readings"),
            F.min("measuring").alias("min_value"),
            F.max("measuring").alias("max_value"),
            avg("measuring").alias("mean_value"),
            stddev_samp("measuring").alias("stddev_value"),
        )
    )


def station_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest value of each quantity into one row per station."""
    readings_df = usable_rows(
        stored.measurement_history(spark, data_dir), list(schemas.QUANTITIES)
    )
    reading = struct("at_us", "reading_id", "measuring")
    latest_values = (
        F.max(when(col("type_measuring") == label, reading))["measuring"].alias(
            quantity
        )
        for label, quantity in schemas.QUANTITIES.items()
    )
    last_measured_at = timestamp_micros(F.max("at_us")).alias("last_measured_at")
    return readings_df.groupBy("code").agg(*latest_values, last_measured_at)


def top_flow_stations(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each day's top ``places`` stations by peak flow, with their coordinates."""
    flow_df = flow_rows(stored.measurement_history(spark, data_dir))
    earliest_peak = F.min(struct((-col("measuring")).alias("depth"), "at_us"))
    peaks_df = flow_df.groupBy(
        date_from_epoch_us(col("at_us")).alias("measured_on"), "code"
    ).agg(
        F.max("measuring").alias("peak_flow"),
        timestamp_micros(earliest_peak["at_us"]).alias("peak_at"),
    )
    return (
        top_n_per_key(peaks_df, places, ["measured_on"], desc("peak_flow"), "code")
        .join(
            get_latest_positions(stored.registry_log(spark, data_dir)), "code", "left"
        )
        .select(
            "measured_on",
            "place",
            "code",
            "peak_flow",
            "peak_at",
            *coordinate_columns()
        )
    )


def flow_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate flow into litres per station and UTC day, regardless of reporting frequency.

    Flow is linearly interpolated between readings. Gaps longer than twelve hours are excluded,
    and ``covered_seconds`` reports how much of the day has data.
    """
    intervals_df = build_flow_intervals(
        stored.measurement_history(spark, data_dir), MAX_BRIDGED_GAP_US
    )
    at_us = col("at_us")
    next_us = col("next_us")
    day = col("day")
    days = sequence(floor_div(at_us, DAY_US), floor_div(next_us - 1, DAY_US))
    start = greatest(at_us, day * DAY_US)
    end = least(next_us, (day + 1) * DAY_US)
    litres = (
        (interpolate_flow(start) + interpolate_flow(end))
        / 2
        * ((end - start) / SECOND_US)
    )
    return (
        intervals_df.withColumn("day", explode(days))
        .groupBy("code", date_from_epoch_days(day).alias("measured_on"))
        .agg(
            (F.sum(end - start) / SECOND_US).alias("covered_seconds"),
            F.sum(litres).alias("volume_litres"),
        )
    )


def flow_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's flow to whole UTC hours, interpolating gaps of up to twelve hours."""
    intervals_df = build_flow_intervals(
        stored.measurement_history(spark, data_dir), MAX_BRIDGED_GAP_US
    )
    at_us = col("at_us")
    start = at_us + pmod(-at_us, lit(HOUR_US))
    end = coalesce(col("next_us") - 1, at_us)
    hours = when(start <= end, sequence(start, end, lit(HOUR_US)))
    hour_us = col("hour_us")
    return intervals_df.withColumn("hour_us", explode(hours)).select(
        "code",
        timestamp_micros(hour_us).alias("hour_at"),
        when(hour_us == at_us, col("flow"))
        .otherwise(interpolate_flow(hour_us))
        .alias("flow"),
        (hour_us != at_us).alias("interpolated"),
    )


def flow_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station's trailing 24-hour moving average at each flow reading.

    A sliding frame would re-aggregate the whole window for every row. Instead, the window is split
    into the current day so far and the remainder of the previous day, two running sums ordered by
    time of day. This takes linear time and, since nothing is subtracted, a large spike leaves no
    floating-point error in later windows.
    """
    value, role = col("measuring"), col("role")
    is_current_day = role == _COUNTS_TODAY
    is_previous_day = role == _COUNTS_TOMORROW
    series = Series.over(
        stored.measurement_history(spark, data_dir),
        keys=["code", "day"],
        order=["time_of_day", "role", "reading_id"],
        prepare=_with_window_roles,
    )
    series = series.distinct().scan(
        today_sum=running_sum(when(is_current_day, value)),
        today_count=running_sum(is_current_day.cast("int")),
        rest_sum=sum_after(when(is_previous_day, value)),
        rest_count=sum_after(is_previous_day.cast("int")),
    )
    window_count = col("today_count") + zeroifnull("rest_count")
    return series.rows.filter(role == _ASKS).select(
        "reading_id",
        "code",
        timestamp_micros(col("day") * DAY_US + col("time_of_day")).alias(
            "date_measuring"
        ),
        window_count.alias("window_readings"),
        ((col("today_sum") + zeroifnull("rest_sum")) / window_count).alias("mean_flow"),
    )


# Output rows (_ASKS) sort last within a time of day, so the mean includes all tied readings.
_COUNTS_TODAY, _COUNTS_TOMORROW, _ASKS = range(3)


def _with_window_roles(history: DataFrame) -> DataFrame:
    roles = explode(lit([_COUNTS_TODAY, _COUNTS_TOMORROW, _ASKS]))
    day = floor_div(col("at_us"), DAY_US) + (col("role") == _COUNTS_TOMORROW).cast(
        "int"
    )
    time_of_day = pmod("at_us", lit(DAY_US))
    return (
        flow_rows(history)
        .withColumn("role", roles)
        .withColumns({"day": day, "time_of_day": time_of_day})
        .drop("at_us")
    )
