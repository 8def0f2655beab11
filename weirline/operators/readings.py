"""Select valid readings from the measurement history and build time series from them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_micros, when

from weirline import schemas
from weirline.functions.numbers import is_finite
from weirline.operators.series import Series, lead_fold

SENSOR_KEY = ("code", "type_measuring")


def is_valid_reading() -> Column:
    """Check whether a history row has a label, a timestamp and a finite value."""
    has_required_fields = (
        col("type_measuring").isNotNull() & col("date_measuring").isNotNull()
    )
    return has_required_fields & is_finite(col("measuring"))


def usable_rows(history: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Return valid readings with a station code and ``at_us``, optionally filtered by ``labels``.

    Duplicates from repeated loads are kept. Rows with the same id are identical, so ``distinct``
    removes them, and jobs that only compute a minimum or maximum can skip that cost.
    """
    valid = history.filter(col("code").isNotNull() & is_valid_reading())
    if labels:
        valid = valid.filter(col("type_measuring").isin(*labels))
    at_us = unix_micros("date_measuring").alias("at_us")
    return valid.select("reading_id", *SENSOR_KEY, at_us, "measuring")


def flow_rows(history: DataFrame) -> DataFrame:
    return usable_rows(history, [schemas.FLOW]).drop("type_measuring")


def build_sensor_series(history: DataFrame, labels: Sequence[str] = ()) -> Series:
    """Build a deduplicated series of readings per sensor, sorted by time and then load order."""
    prepare = partial(usable_rows, labels=labels)
    order = ["at_us", "reading_id"]
    series = Series.over(
        history, keys=SENSOR_KEY, order=order, prepare=prepare, is_costly=True
    )
    return series.distinct()


def with_median_and_mad(readings: Series) -> Series:
    """Add the median (``centre``), absolute ``deviation`` and its median, the MAD (``spread``)."""
    return (
        readings.with_lower_median("centre", "measuring")
        .with_columns(deviation=F.abs(col("measuring") - col("centre")))
        .with_lower_median("spread", "deviation")
    )


def compute_median_readings(
    history: DataFrame, keys: Sequence[str], prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the exact lower ``median`` and count (``size``) per key of ``prepare(history)``."""
    by_value = Series.over(
        history, keys=keys, order=["measuring", "reading_id"], prepare=prepare
    )
    median_rows = by_value.distinct().middle_rows()
    return median_rows.select(*keys, col("measuring").alias("median"), "size")


def build_flow_intervals(history: DataFrame, max_gap_us: int) -> DataFrame:
    """Pair each flow reading with the station's next one, if it is within ``max_gap_us``.

    Returns ``code``, ``at_us``, ``flow``, ``next_us`` and ``next_flow``. When readings share a
    timestamp, the most recently loaded one is used.
    """
    series = Series.over(history, keys=["code"], order=["at_us"], prepare=flow_rows)
    series = series.merge_ties(max_by("measuring", "reading_id").alias("flow"))
    paired = series.scan(
        next_us=lead_fold(col("at_us")), next_flow=lead_fold(col("flow"))
    )
    is_within_gap = col("next_us") - col("at_us") <= max_gap_us
    return paired.rows.withColumns(
        {name: when(is_within_gap, col(name)) for name in ("next_us", "next_flow")}
    )


def interpolate_flow(epoch_us: Column) -> Column:
    """Linearly interpolate the flow at ``epoch_us`` within an interval."""
    start_us = col("at_us")
    fraction = (epoch_us - start_us) / (col("next_us") - start_us)
    return col("flow") * (1 - fraction) + col("next_flow") * fraction
