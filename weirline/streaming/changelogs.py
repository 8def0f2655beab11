"""Changelog streams that publish one message per input record.

Spark's keyed state would route all of a station's records through one task. Instead, each batch is
scanned in slices, starting from a table of each station's state after the previous batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirline import schemas
from weirline.frames import cached, union_by_name
from weirline.operators import balances, enrichment
from weirline.operators.decoding import (
    decode_measurements,
    decode_registry,
    drop_accepted_payloads,
    is_accepted_from,
    is_flow_record,
    is_worth_decoding,
    filter_rejected,
    prefilter_by_label,
)
from weirline.operators.encoding import (
    encode_balances,
    encode_enriched,
    decode_trusted_messages,
)
from weirline.operators.skew import Slices
from weirline.session import run_concurrently
from weirline.sinks.broker import Outbound
from weirline.sources.replay import ReplayOrder
from weirline.streaming.job import StreamJob, StreamSettings

STATION_STATE_SCHEMA = (
    "code string, records bigint, total bigint, latest_ms bigint, "
    "position struct<log_offset: bigint, latitude: string, longitude: string>"
)


def flow_balance_changelog_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Publish a station's updated balance as keyed JSON after every flow measurement.

    A live log is assumed to arrive in order. A stored log's files may be out of order, so it is
    replayed in several consecutive offset ranges. A record that arrives after higher offsets were
    published only affects balances from that point on.
    """
    order = ReplayOrder(batches=3, is_wanted=partial(is_worth_decoding, schemas.FLOW))
    job = StreamJob("balance_changelog", spark, data_dir, output_dir, settings, order)
    changelog = job.feed("balance_changelog", schemas.RECORD_SCHEMA)
    balance_table = job.table("balances", schemas.BALANCE_SCHEMA, "code")

    def write_batch(batch: DataFrame, version: int) -> None:
        flow = batch.filter(is_flow_record())
        batch_totals = balances.with_totals(flow).select(
            "code", *balances.TOTALS_COLUMNS
        )
        with cached(batch), cached(
            balance_table.read(version - 1, batch_totals.select("code"))
        ) as previous_balances:
            previous_totals = balances.balances_to_totals(previous_balances)
            changes = balances.balance_changelog(
                flow, balances.plan_arrival_slices(flow), previous_totals
            )
            run_concurrently(
                spark,
                lambda: balance_table.upsert(
                    balances.aggregate_balances(
                        union_by_name(batch_totals, previous_totals)
                    ),
                    version,
                ),
                lambda: job.quarantine.append(filter_rejected(batch), version),
            )
            # The upsert has populated the cache. If run concurrently, each scan would repeat the balance lookup.
            changelog.append(encode_balances(changes, "log_offset"), version)

    decoded = decode_measurements(
        prefilter_by_label(job.log(schemas.MEASUREMENT_LOG), schemas.FLOW)
    )
    job.run(
        _select_updates_and_rejects(decoded).drop("received_at"),
        write_batch,
        outbound=lambda version: [Outbound.of(changelog, version, "log_offset")],
    )
    return decode_trusted_messages(
        changelog.read(), schemas.BALANCE_SCHEMA, "log_offset"
    )


def enriched_updates_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings | None = None,
) -> DataFrame:
    """Publish a station's enriched balance after every flow measurement and registry record.

    All available records are applied in timestamp order, regardless of the number of batches.
    Records that arrive later are applied after them.
    """
    order = ReplayOrder(
        by_time=True, is_wanted=partial(is_worth_decoding, schemas.FLOW)
    )
    job = StreamJob("enriched_updates", spark, data_dir, output_dir, settings, order)
    changelog = job.feed("enriched_updates", schemas.ENRICHED_UPDATE_SCHEMA)
    state_table = job.table("station_states", STATION_STATE_SCHEMA, "code")

    def write_batch(batch: DataFrame, version: int) -> None:
        registry = batch.filter(is_accepted_from(schemas.REGISTRY_LOG))
        updates = enrichment.build_station_updates(
            batch.filter(is_flow_record()), registry
        )
        with cached(batch), cached(
            state_table.read(version - 1, updates.select("code"))
        ) as previous_states:
            slices = Slices.find(updates, keys=["code"], order=enrichment.UPDATE_ORDER)
            changes = enrichment.build_enriched_changelog(
                updates, slices, previous_states
            )
            encoded = encode_enriched(
                changes, "side", "log_offset", *enrichment.PROGRESS_COLUMNS
            )
            run_concurrently(
                spark,
                lambda: changelog.append(encoded, version),
                lambda: state_table.upsert(
                    enrichment.aggregate_station_states(
                        union_by_name(updates, previous_states)
                    ),
                    version,
                ),
                lambda: job.quarantine.append(filter_rejected(batch), version),
            )

    decoded = union_by_name(
        decode_measurements(
            prefilter_by_label(job.log(schemas.MEASUREMENT_LOG), schemas.FLOW)
        ),
        decode_registry(job.log(schemas.REGISTRY_LOG)),
    )
    job.run(
        _select_updates_and_rejects(decoded),
        write_batch,
        outbound=lambda version: [
            Outbound.of(changelog, version, *enrichment.PROGRESS_COLUMNS)
        ],
    )
    published = decode_trusted_messages(
        changelog.read(), schemas.ENRICHED_SCHEMA, "side", "log_offset"
    )
    return enrichment.flatten_location(published)


def _select_updates_and_rejects(decoded: DataFrame) -> DataFrame:
    """Keep only the rows and string fields needed to write a batch."""
    is_needed = (
        is_flow_record()
        | is_accepted_from(schemas.REGISTRY_LOG)
        | col("reason").isNotNull()
    )
    return drop_accepted_payloads(decoded.filter(is_needed)).drop(
        "date_measuring", "measuring"
    )
