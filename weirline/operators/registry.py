"""Station positions from the registry. Stations are identified by payload code, not record key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from weirline.functions.geo import to_cartesian
from weirline.functions.numbers import decimal_value
from weirline.operators.decoding import filter_accepted, decode_registry


def get_valid_registry_records(log: DataFrame) -> DataFrame:
    return filter_accepted(decode_registry(log))


def position_struct() -> Column:
    """Return a position struct that sorts by log offset, so ``max`` selects the latest."""
    return struct("log_offset", "latitude", "longitude")


def to_registry_rows(positions: DataFrame) -> DataFrame:
    """Flatten each station's ``position`` into a row of the registry table."""
    fields = ("latitude", "longitude", "log_offset")
    return positions.select("code", *(f"position.{name}" for name in fields))


def get_latest_positions(log: DataFrame) -> DataFrame:
    """Return the latest ``position`` per station. Null coordinates overwrite earlier values."""
    return (
        get_valid_registry_records(log)
        .groupBy("code")
        .agg(F.max(position_struct()).alias("position"))
    )


def coordinate_columns(position_col: str = "position") -> list[Column]:
    """Return a position's raw coordinate strings as ``lat`` and ``lon``."""
    return [
        col(f"{position_col}.latitude").alias("lat"),
        col(f"{position_col}.longitude").alias("lon"),
    ]


def validate_positions(positions: DataFrame) -> DataFrame:
    """Return each station's validation ``status``, with numeric coordinates if it is "ok"."""
    latitude = col("position.latitude")
    longitude = col("position.longitude")
    parsed = positions.withColumns(
        {"lat": decimal_value(latitude), "lon": decimal_value(longitude)}
    )
    lat, lon = col("lat"), col("lon")
    is_in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    status = (
        when(latitude.isNull() | longitude.isNull(), "missing")
        .when(lat.isNull() | lon.isNull(), "not_numeric")
        .when(is_in_range, "ok")
        .otherwise("out_of_range")
    )
    return parsed.select(
        "code",
        status.alias("status"),
        when(is_in_range, lat).alias("lat"),
        when(is_in_range, lon).alias("lon"),
    )


def get_located_stations(log: DataFrame) -> DataFrame:
    """Return code, lat, lon and ``point`` for stations whose latest position is valid."""
    located = validate_positions(get_latest_positions(log)).filter(
        col("lat").isNotNull()
    )
    return located.select(
        "code", "lat", "lon", to_cartesian(col("lat"), col("lon")).alias("point")
    )
