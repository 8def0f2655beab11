"""Serialize typed rows as keyed JSON messages for downstream systems."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from weirline import schemas


def encode_balances(balances: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode each balance as a message keyed by station code, passing ``extra_cols`` through."""
    payload = to_json(struct(*schemas.BALANCE_FIELDS), {"ignoreNullFields": "false"})
    return _to_keyed_messages(balances, payload, extra_cols)


def encode_enriched(enriched: DataFrame, *extra_cols: str) -> DataFrame:
    """Encode enriched balances, omitting null top-level fields but keeping null coordinates."""
    # Use a map because Spark omits null struct fields but keeps null map values.
    location = create_map(
        lit("lat"), col("location.lat"), lit("lon"), col("location.lon")
    )
    location = when(col("location").isNotNull(), location).alias("location")
    payload = to_json(
        struct(*schemas.BALANCE_FIELDS, location), {"ignoreNullFields": "true"}
    )
    return _to_keyed_messages(enriched, payload, extra_cols)


def decode_trusted_messages(
    messages: DataFrame, schema: str, *extra_cols: str
) -> DataFrame:
    """Decode messages written by this library, which need no validation."""
    message = from_json("payload", schema, {"mode": "FAILFAST"})
    return messages.select(*extra_cols, inline(array(message)))


def _to_keyed_messages(
    df: DataFrame, payload: Column, extra_cols: tuple[str, ...]
) -> DataFrame:
    return df.select(
        *extra_cols, col("code").alias("record_key"), payload.alias("payload")
    )
