"""Shared infrastructure for streaming jobs: sources, checkpointing and the query lifecycle."""

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass, field
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirline import schemas
from weirline.folders import resolve_output_folder
from weirline.frames import cached
from weirline.operators.broker_order import as_ordered_log
from weirline.session import defaults, is_local
from weirline.sinks.broker import Outbound, TopicSink
from weirline.sinks.tables import Feed, KeyedTable
from weirline.sources import stored
from weirline.sources.broker import TopicSource, to_log_records, reorder_batch
from weirline.sources.replay import Inbox, ReplayOrder, replay_in_order

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
POLL_SECONDS = 0.25

WriteBatch = Callable[[DataFrame, int], None]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a stream. By default it processes the available stored logs and stops.

    Attributes:
        interval: Keep the stream running with this trigger interval, such as "30 seconds".
        stop: Set this event to stop the stream after the current batch.
        max_batch_bytes: Approximate limit on the bytes read from a stored log per batch. It does
            not affect tables or per-record output.
        replay_batches: Replay the stored logs in the job's order, in at least this many batches,
            regardless of file layout.
        source: Read the logs from these broker topics instead of from files.
        sink: Also publish the job's output messages to these broker topics.
    """

    interval: str | None = None
    stop: Event = field(default_factory=Event)
    max_batch_bytes: int = 256 * 2**30
    replay_batches: int = 0
    source: TopicSource | None = None
    sink: TopicSink | None = None

    def __post_init__(self):
        if self.replay_batches and self.is_live:
            raise ValueError(
                "only stored logs that are read to their end can be replayed"
            )

    @property
    def is_live(self) -> bool:
        return bool(self.interval or self.source)


class StreamJob:
    """A streaming query whose checkpoint and outputs share one folder.

    A job whose result depends on arrival order specifies ``order``. It never receives an arbitrary
    subset of the stored files: logs are either replayed in consecutive ranges of that order, or
    read in place with all available data in one batch.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        settings: StreamSettings | None,
        order: ReplayOrder | None = None,
        skipped_files: Sequence[int] = (),
    ):
        self.name = name
        self.spark = spark
        self.data_dir = data_dir
        self.folder = resolve_output_folder(spark, output_dir)
        self.settings = settings or StreamSettings()
        self.quarantine = self.feed("quarantine", schemas.QUARANTINE_SCHEMA)
        self._checkpoint = self.folder / "checkpoint"
        self._order = order or (ReplayOrder() if self.settings.replay_batches else None)
        self._skipped_files = skipped_files
        self._log_names: list[str] = []
        self._replayed: dict[Inbox, DataFrame] = {}

    @property
    def mixes_partitions(self) -> bool:
        """Whether a station's records can span broker partitions in the logs requested so far."""
        return bool(self.settings.source) and self._log_names != [
            schemas.MEASUREMENT_LOG
        ]

    def feed(self, name: str, schema: str) -> Feed:
        return Feed(self.folder / name, schema)

    def table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.folder / name, schema, keys)

    def log(self, name: str) -> DataFrame:
        """Stream a log from its earliest record. Request the largest log first."""
        spark, settings = self.spark, self.settings
        self._log_names.append(name)
        if settings.source:
            return to_log_records(settings.source.stream(spark, name))
        inbox_root = self.folder / "inbox"
        # The checkpoint tracks processed files, so a job must resume in its original read mode.
        is_replayed = (
            inbox_root.exists() if self._checkpoint.exists() else self._needs_replay()
        )
        if not is_replayed:
            rate_limit_options = (
                {} if self._order else {"maxBytesPerTrigger": settings.max_batch_bytes}
            )
            log = stored.stream_log(spark, self.data_dir, name, **rate_limit_options)
            return stored.exclude_files(log, self._skipped_files)
        if settings.is_live:
            raise ValueError(
                f"{self.folder.path} holds a replay, which cannot go on live"
            )
        inbox = Inbox(inbox_root / name)
        inbox.waiting.folder.create()
        log = stored.read_log(spark, self.data_dir, name)
        self._replayed[inbox] = stored.exclude_files(log, self._skipped_files)
        return stored.stream_files(inbox.waiting.folder)

    def logs(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.log(name) for name in names}

    def whole_log(self, name: str) -> DataFrame:
        """Read a log's current contents as a static DataFrame."""
        if self.settings.source:
            return as_ordered_log(self.settings.source.dump(self.spark, name))
        return stored.read_log(self.spark, self.data_dir, name)

    def run(
        self,
        stream: DataFrame,
        write_batch: WriteBatch,
        mode: str = "append",
        outbound: Callable[[int], list[Outbound]] | None = None,
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its ID. Failures propagate to the caller.

        If a sink is configured, the batch's ``outbound`` messages are then published to it.
        Decoded registry and balance records from a broker are first put in the broker's order.
        """
        sink = self.settings.sink
        if sink and not outbound:
            raise ValueError(
                f"{self.name} keeps a table and has no messages to publish"
            )
        self._claim_folder()
        needs_reorder = self.mixes_partitions and "source_log" in stream.columns

        def write_and_publish(batch: DataFrame, version: int) -> None:
            with cached(batch) if needs_reorder else nullcontext():
                write_batch(
                    reorder_batch(batch, version) if needs_reorder else batch, version
                )
            for output in outbound(version) if sink else ():
                sink.publish(output)

        interval = self.settings.interval
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(write_and_publish)
            .option("checkpointLocation", self._checkpoint.path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        if not self._replayed:
            self._run_query(writer)
            return
        replay = replay_in_order(
            self._replayed, self._order or ReplayOrder(), self._replay_batches()
        )
        with closing(replay):
            for _ in replay:
                self._run_query(writer)
                if self.settings.stop.is_set():
                    break

    def _run_query(self, writer: DataStreamWriter) -> None:
        if self.settings.stop.is_set():
            return
        with defaults(self.spark, _get_state_store_config(self.spark)):
            query = writer.start()
        try:
            self._await(query)
        finally:
            query.stop()

    def _claim_folder(self) -> None:
        """Claim the output folder, raising if new batches would be mistaken for committed ones."""
        owners = self.folder.values("stream")
        if owners and owners != [self.name]:
            raise ValueError(f"{self.folder.path} belongs to the stream {owners[0]}")
        if owners and not self._checkpoint.exists():
            raise ValueError(f"{self.folder.path} has lost its checkpoint")
        self._checkpoint.create()
        (self.folder / f"stream={self.name}").create()

    def _needs_replay(self) -> bool:
        """Whether to replay. Jobs that skip files default to no: little is left, and they may go live."""
        may_replay = self.settings.replay_batches or (
            self._order and not self._skipped_files
        )
        return (
            bool(may_replay)
            and not self.settings.is_live
            and self._replay_batches() > 1
        )

    def _replay_batches(self) -> int:
        log_bytes = stored.get_table_bytes(
            self.spark, self.data_dir, self._log_names[0]
        )
        min_batches = (
            self.settings.replay_batches or (self._order or ReplayOrder()).batches
        )
        return max(min_batches, math.ceil(log_bytes / self.settings.max_batch_bytes))

    def _await(self, query: StreamingQuery) -> None:
        while not self.settings.stop.is_set():
            if query.awaitTermination(POLL_SECONDS):
                return
        logger.info("stopping after the current batch")
        last_batch_timestamp = _get_last_batch_timestamp(query)
        while not query.awaitTermination(POLL_SECONDS):
            if (
                not query.status["isTriggerActive"]
                or _get_last_batch_timestamp(query) != last_batch_timestamp
            ):
                return


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return STATE_STORE_CONFIG
    # Each batch commits one state store per partition, and the default 200 is too many for one machine.
    cores = spark.sparkContext.defaultParallelism
    return STATE_STORE_CONFIG | {"spark.sql.shuffle.partitions": str(cores)}


def _get_last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None
