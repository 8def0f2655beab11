"""Enrich balances with station locations. Stations missing either are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, when

from weirline import schemas
from weirline.frames import union_by_name
from weirline.functions.numbers import INT64_MIN
from weirline.operators.balances import (
    TOTALS_COLUMNS,
    balance_columns,
    running_totals_folds,
    totals_aggregates,
    with_totals,
)
from weirline.operators.registry import (
    coordinate_columns,
    position_struct,
    get_valid_registry_records,
)
from weirline.operators.series import Series, running_max
from weirline.operators.skew import Slices

# Offsets are not comparable across logs, so order by time, with registry records first on ties.
UPDATE_ORDER = ("received_us", "side", "log_offset")
_OPENING, _REGISTRY, _MEASUREMENT = range(3)

PROGRESS_COLUMNS = ("flow_records", "registry_offset")


def location_struct(position_col: str = "position") -> Column:
    return struct(*coordinate_columns(position_col)).alias("location")


def enrich(balances: DataFrame, positions: DataFrame) -> DataFrame:
    """Join balances to positions. Both inputs must have one row per station."""
    return balances.join(positions, "code").select(
        *schemas.BALANCE_FIELDS, location_struct()
    )


def flatten_location(enriched: DataFrame) -> DataFrame:
    return enriched.select("*", "location.*").drop("location")


def interleave_logs(
    measurements: DataFrame, registry: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union measurements (with ``extra_cols``) and registry records (with ``position``)."""
    common_cols = [
        "code",
        "log_offset",
        unix_micros("received_at").alias("received_us"),
    ]
    return union_by_name(
        measurements.select(*common_cols, lit(_MEASUREMENT).alias("side"), *extra_cols),
        registry.select(
            *common_cols,
            lit(_REGISTRY).alias("side"),
            position_struct().alias("position")
        ),
    )


def plan_update_slices(measurement_log: DataFrame, registry_log: DataFrame) -> Slices:
    """Plan slices for skewed station keys in the interleaved logs, without parsing measurements."""

    def build_update_keys(measurements: DataFrame, registry: DataFrame) -> DataFrame:
        keyed = measurements.withColumn("code", col("record_key"))
        return interleave_logs(keyed, get_valid_registry_records(registry))

    logs = (measurement_log, registry_log)
    return Slices.find(
        *logs, keys=["code"], order=UPDATE_ORDER, prepare=build_update_keys
    )


def is_measurement() -> Column:
    return col("side") == _MEASUREMENT


def build_station_updates(flow: DataFrame, registry: DataFrame) -> DataFrame:
    """Union the updates that affect a station's enriched balance: flow totals and positions."""
    return interleave_logs(with_totals(flow), registry, *TOTALS_COLUMNS)


def aggregate_station_states(updates: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate updates and prior states per station. Missing totals or positions are null."""
    latest_position = F.max("position").alias("position")
    return updates.groupBy("code").agg(
        *totals_aggregates(), latest_position, *aggregates
    )


def to_enriched_balances(
    states: DataFrame, *extra_cols: Column | str, suffix: str = ""
) -> DataFrame:
    """Convert states that have both totals and a position to enriched balances."""
    records_col = "records" + suffix
    position_col = "position" + suffix
    complete = states.filter(
        col(records_col).isNotNull() & col(position_col).isNotNull()
    )
    return complete.select(
        *extra_cols, "code", *balance_columns(suffix), location_struct(position_col)
    )


def build_enriched_changelog(
    updates: DataFrame,
    slices: Slices,
    initial_states: DataFrame | None = None,
    is_costly: bool = False,
) -> DataFrame:
    """Return the enriched balance after every update, starting from ``initial_states``.

    ``side`` and ``log_offset`` identify the update, and ``PROGRESS_COLUMNS`` order a station's
    states. Set ``is_costly`` to evaluate ``updates`` only once.
    """
    if initial_states is not None:
        sentinels = dict(zip(UPDATE_ORDER, map(lit, (INT64_MIN, _OPENING, INT64_MIN))))
        updates = union_by_name(updates, initial_states.withColumns(sentinels))
    folds = running_totals_folds() | {"position_so_far": running_max(col("position"))}
    states = Series.of(updates, slices, is_costly).scan(**folds).rows
    states = states.filter(col("side") != _OPENING)
    side = when(is_measurement(), "flow").otherwise("registry").alias("side")
    progress_values = (col("records_so_far"), col("position_so_far.log_offset"))
    progress_cols = (
        column.alias(name) for column, name in zip(progress_values, PROGRESS_COLUMNS)
    )
    return to_enriched_balances(
        states, side, "log_offset", *progress_cols, suffix="_so_far"
    )
