"""Idempotent incremental loads into stored tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    lit,
    timestamp_millis,
    trunc,
    when,
)

from weirline import schemas
from weirline.folders import resolve_output_folder
from weirline.frames import union_by_name
from weirline.functions.instants import to_utc_date, date_from_epoch_ms
from weirline.operators import balances, decoding, registry
from weirline.operators.offsets import unseen
from weirline.session import run_concurrently
from weirline.sinks.landing import LandingTable
from weirline.sinks.tables import Feed, KeyedTable, save
from weirline.sources import stored

MERGED_BALANCE_SCHEMA = f"{schemas.BALANCE_SCHEMA}, outcome string"
LOAD_SCHEMA = "file_id bigint, log_offset bigint, code string, records bigint, total bigint, latest_ms bigint"


def balance_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise a table from the published balances and merge new flow measurements into it.

    ``outcome`` is "inserted", "updated" or "kept", relative to the initial snapshot. Each offset
    is merged exactly once regardless of load order; previously merged records are not parsed.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(folder / "balances", MERGED_BALANCE_SCHEMA, ["code"])
    if table.next_version() == 0:
        messages = decoding.decode_balances(stored.balance_log(spark, data_dir))
        initial_totals = balances.balances_to_totals(
            balances.get_latest_balances(messages)
        )
        initial_outcome = lit("kept").alias("outcome")
        table.upsert(
            initial_totals.select("code", *balances.balance_columns(), initial_outcome),
            version=0,
        )

    # Write-ahead log: record each load before merging it, so the next run can recover from a failure.
    loads = Feed(folder / "loads", LOAD_SCHEMA)
    log = stored.measurement_log(spark, data_dir)
    last_version = max(loads.versions(), default=0)
    loads.append(
        _build_incremental_load(log, loads.read() if last_version else None),
        last_version + 1,
    )
    for version in range(table.next_version(), last_version + 2):
        _upsert_totals(
            table, loads.read_version(version).dropna(subset="code"), version
        )
    return table.read()


def _build_incremental_load(log: DataFrame, prior_loads: DataFrame | None) -> DataFrame:
    """Return the file IDs and offsets read, plus per-station totals of the unprocessed records."""
    log = (
        stored.exclude_files(log, stored.collect_file_ids(prior_loads))
        if prior_loads
        else log
    )
    deltas = balances.with_totals(
        decoding.flow_records(unseen(log, prior_loads) if prior_loads else log)
    )
    totals = deltas.groupBy("code").agg(*balances.totals_aggregates())
    return union_by_name(log.select(stored.file_id(), "log_offset"), totals)


def _upsert_totals(table: KeyedTable, deltas: DataFrame, version: int) -> None:
    existing = balances.balances_to_totals(
        table.read(version - 1, deltas.select("code")), "outcome"
    )
    in_initial_snapshot = bool_or(col("outcome") != "inserted")
    outcome = (
        when(in_initial_snapshot, "updated").otherwise("inserted").alias("outcome")
    )
    totals = (
        union_by_name(deltas, existing)
        .groupBy("code")
        .agg(*balances.totals_aggregates(), outcome)
    )
    table.upsert(totals.select("code", *balances.balance_columns(), "outcome"), version)


def registry_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the registry in monthly loads and report the outcome per load and station."""
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(folder / "stations", schemas.REGISTRY_SCHEMA, ["code"])
    decoded = decoding.decode_registry(stored.registry_log(spark, data_dir))
    report, _ = run_concurrently(
        spark,
        lambda: save(
            compute_load_outcomes(decoding.filter_accepted(decoded), table.read()),
            folder / "report",
        ),
        lambda: save(decoding.filter_rejected(decoded), folder / "quarantine"),
    )
    upserts = report.filter(col("outcome") != "stale")
    months = sorted(upserts.agg(collect_set("load_month")).first()[0])
    for version, month in enumerate(months, start=table.next_version()):
        table.upsert(upserts.filter(col("load_month") == month), version)
    return report


def compute_load_outcomes(records: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the upsert outcome and resulting row for each monthly load and station code.

    The stored row is always the one with the highest offset so far, so a single window over a
    station's monthly candidate rows computes the outcomes of all loads.
    """
    month = trunc(to_utc_date("received_at"), "month").alias("load_month")
    candidates = records.groupBy("code", month).agg(
        F.max(registry.position_struct()).alias("offer")
    )
    candidates = union_by_name(
        candidates, stations.select("code", registry.position_struct().alias("offer"))
    )
    load_window = Window.partitionBy("code").orderBy(asc_nulls_first("load_month"))
    previous_position = F.max("offer").over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    incoming = col("offer")
    existing = col("before")
    outcome = (
        when(existing.isNull(), "inserted")
        .when(existing.log_offset > incoming.log_offset, "stale")
        .when(
            existing.dropFields("log_offset") == incoming.dropFields("log_offset"),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        candidates.withColumn("before", previous_position)
        .filter(col("load_month").isNotNull())
        .withColumns({"outcome": outcome, "after": greatest(incoming, existing)})
        .select("load_month", "code", "outcome", "after.*")
    )


def measurement_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the log into a typed, date-partitioned table and summarise it by measurement date and label.

    Downstream jobs can then use column and partition pruning instead of parsing messages.
    """
    table = LandingTable(resolve_output_folder(spark, output_dir))
    table.add(
        parse_typed_measurements(table.unseen(stored.measurement_log(spark, data_dir)))
    )
    daily_groups = table.read().groupBy("measured_on", "type_measuring")
    return daily_groups.agg(
        count("*").alias("records"),
        count_distinct("code").alias("stations"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def parse_typed_measurements(log: DataFrame) -> DataFrame:
    """Parse records into typed rows.

    Valid rows get a ``measured_on`` date; rejected rows keep their raw payload and get a ``reason``.
    """
    required_columns = {
        "record_key": "missing_key",
        "type_measuring": "missing_label",
        "measuring": "missing_measuring",
        "value": "bad_number",
        "epoch_ms": "bad_date",
    }
    reason = decoding.common_rejection_reason()
    for column, reason_code in required_columns.items():
        reason = reason.when(col(column).isNull(), reason_code)
    validated = decoding.decode_measurements(log).withColumn("reason", reason)
    is_valid = col("reason").isNull()
    return decoding.drop_accepted_payloads(validated).select(
        when(is_valid, date_from_epoch_ms(col("epoch_ms"))).alias("measured_on"),
        "log_offset",
        col("record_key").alias("code"),
        "type_measuring",
        timestamp_millis("epoch_ms").alias("measured_at"),
        "value",
        *(
            when(~is_valid, col(name)).alias(name)
            for name in ("source_log", "record_key")
        ),
        "payload",
        "reason",
    )
