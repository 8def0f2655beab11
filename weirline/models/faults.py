"""Sensor fault classification, trained on labels from operator reviews."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from weirline.frames import cached, materialize
from weirline.functions.instants import date_from_epoch_us
from weirline.functions.numbers import is_finite
from weirline.operators.readings import SENSOR_KEY, build_sensor_series
from weirline.operators.series import lead_fold, lag_fold, total
from weirline.sources import stored

TRAINING_CUTOFF = date(2024, 3, 4)
FEATURES = ("is_zero", "is_repeat", "is_stuck", "jump_in_steps", "jump_in_size")


def faulty_reading_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a sensor fault for each reading on or after the cutoff.

    The logistic regression is trained only on reviewed readings from before the cutoff.
    """
    readings = materialize(
        build_fault_features(stored.measurement_history(spark, data_dir))
    )
    is_training = col("measured_on") < cutoff
    labelled_readings = readings.filter(is_training).join(
        get_latest_verdicts(stored.reading_reviews(spark, data_dir)), "reading_id"
    )
    score = _fit_score_expression(labelled_readings).alias("fault_score")
    return readings.filter(~is_training).select("reading_id", *SENSOR_KEY, score)


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each reviewed reading."""
    latest_verdict = max_by("faulty", struct("reviewed_at", "review_id")).alias(
        "faulty"
    )
    return (
        reviews.filter(col("faulty").isNotNull())
        .groupBy("reading_id")
        .agg(latest_verdict)
    )


def build_fault_features(history: DataFrame) -> DataFrame:
    """Build per-reading features for detecting dropouts, stuck sensors and spikes.

    The features compare each value with adjacent readings from the same sensor. They are
    dimensionless, so one model covers all stations and measurement types.
    """
    value = col("measuring")
    prev_value = col("before")
    next_value = col("after")
    # The geometric mean of a sensor's step sizes is robust to spikes.
    log_step = log(F.abs(value - prev_value))
    series = (
        build_sensor_series(history)
        .scan(before=lag_fold(value), after=lead_fold(value))
        .scan(log_steps=total(log_step), steps=total(log_step.isNotNull().cast("int")))
    )
    geometric_mean_step = exp(try_divide("log_steps", "steps"))
    spike_size = least(F.abs(value - prev_value), F.abs(value - next_value))
    features = (
        value == 0,
        value == prev_value,
        (value == prev_value) & (value == next_value),
        log(greatest(try_divide(spike_size, geometric_mean_step) / 3, lit(1.0))),
        try_divide(
            spike_size,
            greatest(F.abs(value), least(F.abs(prev_value), F.abs(next_value))),
        ),
    )
    return series.rows.select(
        "reading_id",
        *SENSOR_KEY,
        date_from_epoch_us(col("at_us")).alias("measured_on"),
        *(
            _finite_or_zero(feature).alias(name)
            for name, feature in zip(FEATURES, features)
        ),
    )


def _fit_score_expression(labelled_readings: DataFrame) -> Column:
    """Fit the classifier and return the fault probability as a column expression."""
    examples = labelled_readings.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("faulty").cast("double").alias("label"),
    )
    with cached(examples):
        total_count, fault_count = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if fault_count in (0, total_count):
            # A classifier needs both classes, so fall back to the Laplace-smoothed fault rate.
            return lit((fault_count + 1) / (total_count + 2))
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
    weighted_features = (
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(weighted_features, model.intercept)))


def _finite_or_zero(feature: Column) -> Column:
    value = feature.cast("float")
    return when(is_finite(value), value).otherwise(0)
