"""Flow balances: the measurement count, integer sum and latest timestamp per station.

Aggregation uses intermediate *totals*: the columns ``records``, ``total`` and ``latest_ms``. Both
measurements and stored balances convert to totals, which can be merged in any order. Only the final
step converts them to the published format, with 32-bit wraparound and a string timestamp.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, max_by, struct

from weirline import schemas
from weirline.frames import union_by_name
from weirline.functions.instants import format_instant_ms, parse_epoch_ms
from weirline.functions.numbers import INT64_MIN, truncate_and_clamp_int32, wrap_int32
from weirline.operators.decoding import filter_accepted, by_record_key
from weirline.operators.series import Fold, Series, running_max, running_sum
from weirline.operators.skew import Slices

TOTALS_COLUMNS = ("records", "total", "latest_ms")


def flow_value() -> Column:
    """Return a decoded measurement's value, defaulting to 0 for non-numeric text."""
    return coalesce("value", lit(0.0))


def measurement_totals() -> dict[str, Column]:
    """Return the totals columns for one measurement. Values are truncated before summing."""
    columns = (
        lit(1).cast("bigint"),
        truncate_and_clamp_int32(flow_value()).cast("bigint"),
        col("epoch_ms"),
    )
    return dict(zip(TOTALS_COLUMNS, columns))


def with_totals(measurements: DataFrame) -> DataFrame:
    """Keep decoded measurements that have a record key and add the totals columns."""
    return by_record_key(measurements).withColumns(measurement_totals())


def balances_to_totals(balances: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert published balances to totals to resume aggregation. Null numbers become 0."""
    return balances.select(
        "code",
        coalesce("count", lit(0)).cast("bigint").alias("records"),
        coalesce("measuring", lit(0)).cast("bigint").alias("total"),
        parse_epoch_ms(col("date_measuring")).alias("latest_ms"),
        *extra_cols,
    )


def totals_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions that merge totals within a group or over a window."""
    aggs = {
        name: agg_fn(name)
        for agg_fn, name in zip((F.sum, F.sum, F.max), TOTALS_COLUMNS)
    }
    return [
        (agg.over(window) if window else agg).alias(name) for name, agg in aggs.items()
    ]


def running_totals_folds() -> dict[str, Fold]:
    """Return folds that compute a series' running totals in columns suffixed ``_so_far``."""
    folds = (running_sum, running_sum, running_max)
    return {
        f"{name}_so_far": fold(col(name)) for fold, name in zip(folds, TOTALS_COLUMNS)
    }


def balance_columns(suffix: str = "") -> list[Column]:
    """Format totals as ``count``, ``measuring`` and ``date_measuring`` (never before 1970)."""
    records, total, latest_ms = (col(name + suffix) for name in TOTALS_COLUMNS)
    return [
        wrap_int32(records).alias("count"),
        wrap_int32(total).alias("measuring"),
        format_instant_ms(greatest(latest_ms, lit(0))).alias("date_measuring"),
    ]


def aggregate_balances(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate totals by station and ``extra_keys`` into the published balance format."""
    aggregated = totals.groupBy("code", *extra_keys).agg(*totals_aggregates())
    return aggregated.select("code", *extra_keys, *balance_columns())


def compute_current_balances(measurements: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each station's balance from batch or streaming decoded measurements."""
    return aggregate_balances(with_totals(measurements), *extra_keys)


def plan_arrival_slices(log: DataFrame) -> Slices:
    """Plan slices that split skewed station keys by log offset, without reading payloads."""
    return Slices.find(log, keys=["code"], order=["log_offset"], prepare=by_record_key)


def balance_changelog(
    flow: DataFrame,
    slices: Slices,
    initial_totals: DataFrame | None = None,
    is_costly: bool = False,
) -> DataFrame:
    """Return each station's balance after every flow record, starting from ``initial_totals``.

    Set ``is_costly`` to evaluate ``flow`` only once, for example when it involves parsing messages.
    """
    totals = with_totals(flow).select("code", "log_offset", *TOTALS_COLUMNS)
    if initial_totals is not None:
        sentinels = {"log_offset": lit(INT64_MIN), "is_opening": lit(True)}
        totals = union_by_name(
            totals,
            initial_totals.select("code", *TOTALS_COLUMNS).withColumns(sentinels),
        )
    running_totals = (
        Series.of(totals, slices, is_costly).scan(**running_totals_folds()).rows
    )
    if initial_totals is not None:
        running_totals = running_totals.filter(col("is_opening").isNull())
    return running_totals.select("log_offset", "code", *balance_columns("_so_far"))


def get_latest_balances(decoded_balances: DataFrame) -> DataFrame:
    """Return each station's latest valid balance by log offset, regardless of count or date."""
    message = struct(*schemas.BALANCE_FIELDS[1:], "log_offset")
    latest = max_by(message, "log_offset").alias("latest")
    return (
        filter_accepted(decoded_balances)
        .groupBy("code")
        .agg(latest)
        .select("code", "latest.*")
    )
