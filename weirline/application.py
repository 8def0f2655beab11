"""The station application's outputs and the logic that updates them for each batch.

The stream applies successive micro-batches, while a rebuild applies both logs in full as a single
batch. Both use this code, which keeps their results consistent.
"""

import logging
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bool_or, col, count_if, lit

from weirline import schemas
from weirline.folders import Folder
from weirline.frames import cached, create_single_row_df, union_by_name
from weirline.operators import enrichment
from weirline.operators.balances import (
    plan_arrival_slices,
    balance_changelog,
    balance_columns,
    balances_to_totals,
    totals_aggregates,
    with_totals,
)
from weirline.operators.decoding import is_accepted_from, is_flow_record, is_high_ph
from weirline.operators.encoding import encode_balances, encode_enriched
from weirline.operators.registry import (
    position_struct,
    get_valid_registry_records,
    to_registry_rows,
)
from weirline.operators.skew import Slices
from weirline.session import run_concurrently
from weirline.sinks.broker import Outbound
from weirline.sinks.tables import Feed, KeyedTable, route_to_feeds

INPUT_LOGS = (schemas.MEASUREMENT_LOG, schemas.REGISTRY_LOG)
STAGE_COUNTS_SCHEMA = (
    "measurements_read bigint, flow_records bigint, high_ph_records bigint, "
    "unkeyed_flow_records bigint, registry_read bigint, registry_accepted bigint, "
    "enriched_records bigint"
)
PROCESSED_OFFSETS_SCHEMA = "source_log string, file_id bigint, log_offset bigint"

logger = logging.getLogger(__name__)


class StationApp:
    """One generation of the application's outputs.

    Two outputs are internal: ``registry_feed`` stores the valid registry records, and
    ``rebuilt_from`` stores the file ID and offset of every record processed by this generation's
    rebuild. ``enriched_updates`` is written only when ``every_change`` is set.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.flow_feed = Feed(
            folder / "flow_feed", f"{schemas.LOG_SCHEMA}, value double, epoch_ms bigint"
        )
        self.high_ph_feed = Feed(folder / "high_ph_feed", schemas.LOG_SCHEMA)
        self.registry_feed = Feed(folder / "registry_feed", schemas.LOG_SCHEMA)
        self.quarantine = Feed(folder / "quarantine", schemas.QUARANTINE_SCHEMA)
        self.balance_changelog = Feed(
            folder / "balance_changelog", schemas.RECORD_SCHEMA
        )
        self.enriched_messages = Feed(
            folder / "enriched_messages", schemas.MESSAGE_SCHEMA
        )
        self.enriched_updates = Feed(
            folder / "enriched_updates", schemas.ENRICHED_UPDATE_SCHEMA
        )
        self.balances = KeyedTable(
            folder / "balances", schemas.BALANCE_SCHEMA, ["code"]
        )
        self.registry = KeyedTable(
            folder / "registry", schemas.REGISTRY_SCHEMA, ["code"]
        )
        self.enriched = KeyedTable(
            folder / "enriched", schemas.ENRICHED_SCHEMA, ["code"]
        )
        self.stage_counts = Feed(folder / "stage_counts", STAGE_COUNTS_SCHEMA)
        self.rebuilt_from = Feed(folder / "rebuilt_from", PROCESSED_OFFSETS_SCHEMA)

    @classmethod
    def current(cls, root: Folder) -> "StationApp":
        """Return the last completed rebuild's generation, which readers and the stream use."""
        return cls(root / f"generation={max(root.numbers('generation'), default=0)}")

    def apply(
        self, decoded_df: DataFrame, version: int, every_change: bool = False
    ) -> None:
        """Apply a batch of decoded records, writing the given version of every output.

        The batch is parsed once as it is written to the feeds, and downstream steps read the typed
        columns back. Those steps start from the previous version, so a partially written batch is
        safe to retry. With ``every_change``, an enriched message is also emitted per record:
        registry records first, then flow records, each in arrival order.
        """
        routes = {
            self.quarantine: col("reason").isNotNull(),
            self.flow_feed: is_flow_record(),
            self.high_ph_feed: is_high_ph(),
            self.registry_feed: is_accepted_from(schemas.REGISTRY_LOG),
        }
        observation = Observation()
        route_to_feeds(
            decoded_df.observe(observation, *_stage_count_aggregates()), routes, version
        )
        flow_df = self.flow_feed.read_version(version)
        registry_df = get_valid_registry_records(
            self.registry_feed.read_version(version)
        )
        steps = [self._update_tables, self._append_changelog]
        steps += [self._append_updates] if every_change else []
        prior_state_df = self._opening(flow_df, registry_df, version)
        with cached(prior_state_df) if version else nullcontext():
            tasks = (
                partial(step, flow_df, registry_df, prior_state_df, version)
                for step in steps
            )
            run_concurrently(self.folder.spark, *tasks)
        enriched_feed = (
            self.enriched_updates if every_change else self.enriched_messages
        )
        counts = observation.get | {
            "enriched_records": enriched_feed.read_version(version).count()
        }
        logger.info("version %d: %s", version, counts)
        self.stage_counts.append(
            create_single_row_df(self.folder.spark, **counts), version
        )

    def outbound(self, version: int) -> list[Outbound]:
        """Return a version's broker messages, using per-record enriched updates if they exist."""
        enriched = Outbound.of(self.enriched_messages, version)
        if (self.enriched_updates.folder / f"version={version}").exists():
            updates_df = self.enriched_updates.read_version(version)
            enriched = Outbound(enriched.name, updates_df, enrichment.PROGRESS_COLUMNS)
        per_record_feeds = (self.flow_feed, self.high_ph_feed, self.balance_changelog)
        return [
            *(Outbound.of(feed, version, "log_offset") for feed in per_record_feeds),
            enriched,
        ]

    def _opening(
        self, flow_df: DataFrame, registry_df: DataFrame, version: int
    ) -> DataFrame:
        """Read the previous version's totals and positions for the stations in this batch."""
        keys_df = union_by_name(
            flow_df.select(col("record_key").alias("code")), registry_df.select("code")
        )
        positions_df = self.registry.read(version - 1, keys_df).withColumn(
            "position", position_struct()
        )
        totals_df = balances_to_totals(self.balances.read(version - 1, keys_df))
        return enrichment.aggregate_station_states(
            union_by_name(totals_df, positions_df)
        )

    def _append_changelog(
        self,
        flow_df: DataFrame,
        registry_df: DataFrame,
        prior_state_df: DataFrame,
        version: int,
    ) -> None:
        changelog_df = balance_changelog(
            flow_df, plan_arrival_slices(flow_df), prior_state_df
        )
        self.balance_changelog.append(
            encode_balances(changelog_df, "log_offset"), version
        )

    def _append_updates(
        self,
        flow_df: DataFrame,
        registry_df: DataFrame,
        prior_state_df: DataFrame,
        version: int,
    ) -> None:
        updates_df = enrichment.build_station_updates(flow_df, registry_df)
        slices = Slices.find(updates_df, keys=["code"], order=["side", "log_offset"])
        changelog_df = enrichment.build_enriched_changelog(
            updates_df, slices, prior_state_df
        )
        messages_df = encode_enriched(
            changelog_df, "side", "log_offset", *enrichment.PROGRESS_COLUMNS
        )
        self.enriched_updates.append(messages_df, version)

    def _update_tables(
        self,
        flow_df: DataFrame,
        registry_df: DataFrame,
        prior_state_df: DataFrame,
        version: int,
    ) -> None:
        changes_df = union_by_name(
            with_totals(flow_df)
            .groupBy("code")
            .agg(*totals_aggregates(), lit(True).alias("measured")),
            registry_df.select(
                "code",
                position_struct().alias("position"),
                lit(True).alias("registered"),
            ),
        )
        state_df = enrichment.aggregate_station_states(
            union_by_name(changes_df, prior_state_df),
            bool_or("measured").alias("measured"),
            bool_or("registered").alias("registered"),
        )
        with cached(state_df):
            updated_balances_df = state_df.filter("measured").select(
                "code", *balance_columns()
            )
            enriched_df = enrichment.to_enriched_balances(state_df)
            run_concurrently(
                self.folder.spark,
                lambda: self.balances.upsert(updated_balances_df, version),
                lambda: self.registry.upsert(
                    to_registry_rows(state_df.filter("registered")), version
                ),
                lambda: self.enriched.upsert(enriched_df, version),
                lambda: self.enriched_messages.append(
                    encode_enriched(enriched_df), version
                ),
            )


def _stage_count_aggregates() -> list[Column]:
    stage_conditions = {
        "measurements_read": col("source_log") == schemas.MEASUREMENT_LOG,
        "flow_records": is_flow_record(),
        "high_ph_records": is_high_ph(),
        "unkeyed_flow_records": is_flow_record() & col("record_key").isNull(),
        "registry_read": col("source_log") == schemas.REGISTRY_LOG,
        "registry_accepted": is_accepted_from(schemas.REGISTRY_LOG),
    }
    return [
        count_if(condition).alias(stage)
        for stage, condition in stage_conditions.items()
    ]
