"""Day-ahead flow forecasting.

A station's flow is modelled as a slowly changing level with multiplicative daily seasonality. Rain
raises the level, which then recedes toward the station's base flow. Seasonality and base flow are
fitted per station, and the recession constant across the whole network. Fitting uses hourly means,
so a station has at most 24 rows per day regardless of its number of readings.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    count,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    median,
    percentile,
    pmod,
    shiftright,
    sin,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from weirline.frames import materialize
from weirline.functions.instants import DAY_US, HOUR_US
from weirline.functions.numbers import floor_div, is_finite
from weirline.operators.readings import flow_rows
from weirline.operators.skew import Slices, salted_lookup_join
from weirline.sources import stored

TRAINING_CUTOFF = date(2024, 3, 4)
MIN_READINGS = 20

# Daily seasonality is a sum of Fourier terms with 24-hour and 12-hour periods.
FOURIER_TERMS = {
    "cos_1": (cos, 1),
    "sin_1": (sin, 1),
    "cos_2": (cos, 2),
    "sin_2": (sin, 2),
}

# Hours that deviate from the daily median by this fraction or more are excluded from the seasonal
# fit as outliers.
MAX_SEASONAL_DROP = 0.9
BASE_FLOW_QUANTILE = 0.25


def flow_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each flow reading on or after the cutoff, as of the preceding midnight.

    The model is trained only on days before the cutoff.
    """
    history = stored.measurement_history(spark, data_dir)
    is_training = col("day") < (cutoff - date(1970, 1, 1)).days
    readings = _flow_rows_with_day(history).distinct()
    daily_models = materialize(
        _build_daily_station_models(
            _with_seasonal_coefficients(_compute_hourly_means(readings), is_training),
            is_training,
        )
    )
    recession_constant = _estimate_recession_constant(daily_models.filter(is_training))

    slices = Slices.find(history, keys=["code", "day"], prepare=_flow_rows_with_day)
    forecast_models = daily_models.filter(
        ~is_training & (col("learned_from") >= MIN_READINGS)
    )
    timestamp_us = col("at_us")
    decay_factor = F.pow(
        lit(recession_constant), (timestamp_us - col("known.at_us")) / DAY_US
    )
    level = col("base") + (col("known.level") - col("base")) * decay_factor
    predicted = level * _seasonal_factor(timestamp_us)
    return salted_lookup_join(
        readings.filter(~is_training), forecast_models, slices, spread_by="reading_id"
    ).select(
        "reading_id",
        "code",
        timestamp_micros(timestamp_us).alias("date_measuring"),
        col("measuring").alias("actual"),
        when(is_finite(predicted), predicted).otherwise(0.0).alias("predicted"),
    )


def _flow_rows_with_day(history: DataFrame) -> DataFrame:
    return flow_rows(history).withColumn("day", floor_div(col("at_us"), DAY_US))


def _compute_hourly_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "code", "day", floor_div(col("at_us"), HOUR_US).alias("hour")
    ).agg(
        shiftright(F.min("at_us") + F.max("at_us"), 1).alias("at_us"),
        avg("measuring").alias("flow"),
        count("*").alias("readings"),
    )


def _with_seasonal_coefficients(
    hourly_means: DataFrame, is_training: Column
) -> DataFrame:
    """Add each station's Fourier coefficients, shrunk toward zero if it has few training hours."""
    station_window = Window.partitionBy("code")
    daily_median = median("flow").over(Window.partitionBy("code", "day"))
    deviation = when(is_training & (F.abs("swing") < MAX_SEASONAL_DROP), col("swing"))

    def fit_coefficient(name: str) -> Column:
        term = when(deviation.isNotNull(), _fourier_term(name, col("at_us")))
        dot_product = F.sum(deviation * term).over(station_window)
        sum_of_squares = F.sum(term * term).over(station_window)
        return zeroifnull(dot_product / (sum_of_squares + 1))

    return (
        hourly_means.repartition("code")
        .withColumn("swing", try_divide(col("flow"), daily_median) - 1)
        .withColumns({name: fit_coefficient(name) for name in FOURIER_TERMS})
    )


def _build_daily_station_models(
    hourly_means: DataFrame, is_training: Column
) -> DataFrame:
    """Return model parameters, ``closing`` level and prior close (``known``) per station-day."""
    station_window = Window.partitionBy("code")
    level = col("level")
    hourly_window = station_window.orderBy("hour")
    recent_levels = collect_list(struct(level, "at_us")).over(
        hourly_window.rowsBetween(-2, 0)
    )
    # The median of the last three hourly levels is robust to a single spike.
    closing_level = get(sort_array("recent"), shiftright(size("recent") - 1, 1))
    return (
        hourly_means.withColumn("level", col("flow") / _seasonal_factor(col("at_us")))
        .select(
            "*",
            recent_levels.alias("recent"),
            lead("day").over(hourly_window).alias("next_day"),
            percentile(when(is_training, level), BASE_FLOW_QUANTILE)
            .over(station_window)
            .alias("base"),
            F.sum(when(is_training, col("readings")))
            .over(station_window)
            .alias("learned_from"),
        )
        .filter(~col("next_day").eqNullSafe(col("day")))
        .select(
            "code",
            "day",
            "learned_from",
            "base",
            *FOURIER_TERMS,
            closing_level.alias("closing")
        )
        .withColumn("known", lag("closing").over(station_window.orderBy("day")))
    )


def _estimate_recession_constant(daily_models: DataFrame) -> float:
    """Estimate the median fraction of a substantial rise above base flow remaining after a day."""
    start_excess, end_excess = (
        col(name).level - col("base") for name in ("known", "closing")
    )
    elapsed_days = (col("closing.at_us") - col("known.at_us")) / DAY_US
    high_flow_days = daily_models.filter(
        (start_excess > 0.2 * F.abs("base")) & (elapsed_days > 0)
    )
    decay_factor = F.pow(
        greatest(end_excess / start_excess, lit(0.0)), 1 / elapsed_days
    )
    # A histogram of integer percentages gives an exact, and therefore deterministic, median.
    percent = least(decay_factor * 100, lit(100.0)).cast("int").alias("percent")
    histogram = high_flow_days.groupBy(percent).count()
    (median_percent,) = histogram.agg(percentile("percent", 0.5, col("count"))).first()
    return 1.0 if median_percent is None else median_percent / 100


def _fourier_term(name: str, timestamp_us: Column) -> Column:
    trig_func, cycles_per_day = FOURIER_TERMS[name]
    return trig_func(
        pmod(timestamp_us, lit(DAY_US)) * (2 * math.pi * cycles_per_day / DAY_US)
    )


def _seasonal_factor(timestamp_us: Column) -> Column:
    fourier_sum = sum(
        col(name) * _fourier_term(name, timestamp_us) for name in FOURIER_TERMS
    )
    return 1 + greatest(fourier_sum, lit(-MAX_SEASONAL_DROP))
