"""Rating curves: the power-law relationship between a station's water level and flow."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    log,
    regr_intercept,
    regr_slope,
    sqrt,
    when,
)

from weirline import schemas
from weirline.functions.instants import date_from_epoch_us
from weirline.operators.readings import SENSOR_KEY, compute_median_readings, usable_rows
from weirline.sources import stored


def rating_curve_fit(
    spark: SparkSession, data_dir: str, min_points: int = 7
) -> DataFrame:
    """Fit ``ln(flow) = intercept + exponent * ln(level)`` per station, by least squares.

    Each day with both measurement types contributes one point. Daily medians are used because they
    are robust to spikes.
    """
    medians = compute_median_readings(
        stored.measurement_history(spark, data_dir),
        [*SENSOR_KEY, "day"],
        _positive_readings,
    )
    points = medians.groupBy("code", "day").agg(
        _log_median(schemas.WATER_LEVEL).alias("x"),
        _log_median(schemas.FLOW).alias("y"),
    )
    x, y = col("x"), col("y")
    # Each station has one row per day here, so high-volume stations do not skew the window.
    station_window = Window.partitionBy("code")
    coefficients = {"intercept": regr_intercept(y, x), "exponent": regr_slope(y, x)}
    fitted = points.dropna().withColumns(
        {name: expr.over(station_window) for name, expr in coefficients.items()}
    )
    residual = y - col("intercept") - col("exponent") * x
    return (
        fitted.groupBy("code", "intercept", "exponent")
        .agg(count("*").alias("points"), sqrt(avg(residual * residual)).alias("rmse"))
        .filter((col("points") >= min_points) & col("exponent").isNotNull())
        .select("code", "points", "intercept", "exponent", "rmse")
    )


def _positive_readings(history: DataFrame) -> DataFrame:
    readings = usable_rows(history, [schemas.WATER_LEVEL, schemas.FLOW]).filter(
        col("measuring") > 0
    )
    return readings.withColumn("day", date_from_epoch_us(col("at_us"))).drop("at_us")


def _log_median(measurement_type: str) -> Column:
    return log(F.max(when(col("type_measuring") == measurement_type, col("median"))))
