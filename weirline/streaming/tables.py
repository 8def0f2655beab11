"""Streaming jobs that maintain one up-to-date row per station.

Each micro-batch is read and decoded once. The aggregations are commutative, so tasks partially
aggregate hot keys before the shuffle, and results do not depend on delivery order. Aggregates are kept
in Spark's state store, with the table as the sink. The exceptions are registry and balance records
from a broker, which are merged with the existing table rows instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from weirline import schemas
from weirline.frames import cached, union_by_name
from weirline.operators import balances, decoding
from weirline.operators.encoding import encode_enriched
from weirline.operators.enrichment import flatten_location, location_struct
from weirline.operators.registry import position_struct, to_registry_rows
from weirline.session import run_concurrently
from weirline.sinks.broker import Outbound
from weirline.streaming.job import StreamJob, StreamSettings, WriteBatch

STATION_STATE_SCHEMA = (
    "code string, "
    "balance struct<log_offset: bigint, count: int, measuring: int, date_measuring: string>, "
    "position struct<log_offset: bigint, latitude: string, longitude: string>"
)


def flow_balance_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Maintain each station's running flow balance. Late measurements are never dropped."""
    job = StreamJob("flow_balance", spark, data_dir, output_dir, settings)
    table = job.table("balances", schemas.BALANCE_SCHEMA, "code")
    output_columns = ["code", *balances.balance_columns()]
    log_df = decoding.prefilter_by_label(job.log(schemas.MEASUREMENT_LOG), schemas.FLOW)
    station_code = when(decoding.is_flow_record(), col("record_key"))
    decoded_df = decoding.decode_measurements(log_df).withColumn("code", station_code)
    _run_latest_state_query(
        job,
        _select_required_columns(decoded_df, "value", "epoch_ms"),
        balances.measurement_totals(),
        balances.totals_aggregates(),
        write=lambda totals_df, version: table.upsert(
            totals_df.select(output_columns), version
        ),
    )
    return table.read()


def registry_table_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Maintain each station's latest position by log offset, regardless of delivery order."""
    job = StreamJob("registry_table", spark, data_dir, output_dir, settings)
    table = job.table("registry", schemas.REGISTRY_SCHEMA, "code")
    state_columns = {"position": position_struct()}
    decoded_df = decoding.decode_registry(job.log(schemas.REGISTRY_LOG))
    _run_latest_state_query(
        job,
        _select_required_columns(decoded_df, "received_at", "latitude", "longitude"),
        state_columns,
        _build_latest_aggregations(state_columns),
        write=lambda positions_df, version: table.upsert(
            to_registry_rows(positions_df), version
        ),
        read=lambda version, codes_df: table.read(version, codes_df).withColumns(
            state_columns
        ),
    )
    return table.read()


def balance_table_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Maintain each station's latest published balance from the stream of balance messages."""
    job = StreamJob("balance_table", spark, data_dir, output_dir, settings)
    table = job.table(
        "balances", f"{schemas.BALANCE_SCHEMA}, log_offset bigint", "code"
    )
    state_columns = {"balance": _build_balance_struct()}
    decoded_df = decoding.decode_balances(job.log(schemas.BALANCE_LOG))
    _run_latest_state_query(
        job,
        _select_required_columns(
            decoded_df, "received_at", *schemas.BALANCE_FIELDS[1:]
        ),
        state_columns,
        _build_latest_aggregations(state_columns),
        write=lambda latest_df, version: table.upsert(
            latest_df.select("code", "balance.*"), version
        ),
        read=lambda version, codes_df: table.read(version, codes_df).withColumns(
            state_columns
        ),
    )
    return table.read()


def balance_registry_join_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Maintain an inner join of each station's latest published balance and latest position.

    A station is emitted once it has both. Whenever either side changes, the row is upserted again
    and written as a keyed JSON message.
    """
    job = StreamJob("balance_registry_join", spark, data_dir, output_dir, settings)
    join_state_table = job.table("sides", STATION_STATE_SCHEMA, "code")
    table = job.table("enriched", schemas.ENRICHED_SCHEMA, "code")
    message_feed = job.feed("enriched_messages", schemas.MESSAGE_SCHEMA)

    def write_enriched(stations_df: DataFrame, version: int) -> None:
        with cached(stations_df):
            if job.mixes_partitions:
                join_state_table.upsert(stations_df, version)
            enriched_df = stations_df.dropna().select(
                "code", "balance.*", location_struct()
            )
            run_concurrently(
                spark,
                lambda: table.upsert(enriched_df, version),
                lambda: message_feed.append(encode_enriched(enriched_df), version),
            )

    state_columns = {
        "balance": when(
            col("source_log") == schemas.BALANCE_LOG, _build_balance_struct()
        ),
        "position": when(col("source_log") == schemas.REGISTRY_LOG, position_struct()),
    }
    decoded_df = decoding.decode_logs(
        job.logs(schemas.BALANCE_LOG, schemas.REGISTRY_LOG)
    )
    _run_latest_state_query(
        job,
        _select_required_columns(
            decoded_df,
            "received_at",
            "latitude",
            "longitude",
            *schemas.BALANCE_FIELDS[1:],
        ),
        state_columns,
        _build_latest_aggregations(state_columns),
        write_enriched,
        read=join_state_table.read,
        outbound=lambda version: [Outbound.of(message_feed, version)],
    )
    return flatten_location(table.read())


def _run_latest_state_query(
    job: StreamJob,
    records_df: DataFrame,
    state_columns: dict[str, Column],
    aggregations: list[Column],
    write: WriteBatch,
    read: Callable[[int, DataFrame], DataFrame] | None = None,
    outbound: Callable[[int], list[Outbound]] | None = None,
) -> None:
    """Aggregate ``state_columns`` by station and pass each micro-batch's updated rows to ``write``.

    Invalid records go through the same aggregation in separate groups and are then quarantined.

    When broker partitions are interleaved, record ordering depends on the entire micro-batch, which
    a streaming aggregation cannot access. In that case, each micro-batch is merged with the previous
    state returned by ``read``.
    """
    reject_column = when(
        col("reason").isNotNull(), struct(*job.quarantine.columns)
    ).alias("reject")

    def aggregate_state(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(state_columns)
            .groupBy("code", reject_column)
            .agg(*aggregations)
        )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        with cached(
            aggregate_state(batch_df) if job.mixes_partitions else batch_df
        ) as aggregated_df:
            job.quarantine.append(
                aggregated_df.dropna(subset="reject").select("reject.*"), version
            )
            stations_df = aggregated_df.filter(col("reject").isNull()).drop("reject")
            if job.mixes_partitions:
                previous_state_df = read(version - 1, stations_df.select("code"))
                stations_df = (
                    union_by_name(stations_df, previous_state_df)
                    .groupBy("code")
                    .agg(*aggregations)
                )
            write(stations_df, version)

    stream_df = records_df if job.mixes_partitions else aggregate_state(records_df)
    job.run(stream_df, write_batch, "update", outbound=outbound)


def _select_required_columns(decoded_df: DataFrame, *fields: str) -> DataFrame:
    filtered_df = decoded_df.filter(col("code").isNotNull() | col("reason").isNotNull())
    quarantine_columns = decoding.filter_rejected(decoded_df).columns
    return decoding.drop_accepted_payloads(filtered_df).select(
        *quarantine_columns, "code", *fields
    )


def _build_balance_struct() -> Column:
    return struct("log_offset", *schemas.BALANCE_FIELDS[1:])


def _build_latest_aggregations(state_columns: dict[str, Column]) -> list[Column]:
    return [F.max(name).alias(name) for name in state_columns]
