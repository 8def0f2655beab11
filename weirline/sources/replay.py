"""Replay logs stored in unordered files to a stream as ordered batches."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when

from weirline import schemas
from weirline.folders import Folder
from weirline.frames import union_by_name
from weirline.operators.offsets import unseen
from weirline.operators.skew import with_range_index
from weirline.sinks.tables import Feed
from weirline.sources import stored

_EXCLUDED_PART = -1


@dataclass(frozen=True)
class ReplayOrder:
    """Ordering and batching options for replaying a job's logs.

    Attributes:
        batches: Minimum number of batches to deliver a stored log in.
        by_time: Split all logs at the same timestamps. Otherwise the first log is split by offset,
            and the others are delivered in full with its first batch.
        is_wanted: Predicate selecting which records of the first log to replay.
    """

    batches: int = 1
    by_time: bool = False
    is_wanted: Callable[[], Column] = lambda: lit(True)


class Inbox:
    """Tracks one log's pending batches and the offsets that the stream has consumed."""

    def __init__(self, folder: Folder):
        self.waiting = Feed(folder / "waiting", schemas.LOG_SCHEMA)
        self._taken = Feed(folder / "taken", "log_offset bigint")
        self._files = Feed(folder / "files", "file_id bigint")
        self._next = (
            max(self.waiting.versions() + self._taken.versions(), default=-1) + 1
        )

    def undelivered(self, log_df: DataFrame) -> DataFrame:
        if not self._next:
            return log_df
        return unseen(
            self._in_open_files(log_df),
            union_by_name(self.waiting.read(), self._taken.read()),
        )

    def close_files(self, log_df: DataFrame) -> None:
        """Mark the log's current files as fully delivered, so that later replays skip them."""
        self._files.append(
            self._in_open_files(log_df).select(stored.file_id()).distinct(), self._next
        )

    def put(self, batch_dir: Folder, is_included: bool) -> int:
        version, self._next = self._next, self._next + 1
        (self.waiting if is_included else self._taken).adopt(batch_dir, version)
        return version

    def retire(self, version: int) -> None:
        """Record the offsets of a batch that the stream has committed, and expire its data."""
        self._taken.append(self.waiting.read_version(version), version)
        self.waiting.expire([version])

    def _in_open_files(self, log_df: DataFrame) -> DataFrame:
        delivered_file_ids = (
            stored.collect_file_ids(self._files.read())
            if self._files.versions()
            else []
        )
        return stored.exclude_files(log_df, delivered_file_ids)


def replay_in_order(
    logs: dict[Inbox, DataFrame], order: ReplayOrder, num_batches: int
) -> Iterator[None]:
    """Copy logs to their inboxes in consecutive batches of roughly equal size, yielding after each.

    The consumer must commit all pending data before resuming the generator. Records delivered by an
    earlier replay are skipped. Yields at least once, so the consumer can finish interrupted work.
    """
    yield from _deliver_batches(
        {inbox: inbox.undelivered(df) for inbox, df in logs.items()}, order, num_batches
    )
    for inbox, df in logs.items():
        inbox.close_files(df)


def _deliver_batches(
    logs: dict[Inbox, DataFrame], order: ReplayOrder, num_batches: int
) -> Iterator[None]:
    primary_df = next(iter(logs.values()))
    order_col = unix_micros("received_at") if order.by_time else col("log_offset")
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        primary_df.agg(
            percentile_approx(order_col, quantiles, 20 * num_batches)
        ).first()[0]
        or []
    )

    with ExitStack() as stack:
        staging_dirs = {}
        for inbox, log_df in logs.items():
            should_split = order.by_time or log_df is primary_df
            parts = with_range_index(
                log_df, "part", order_col, boundaries[1:] if should_split else []
            )
            if log_df is primary_df:
                parts = _mask_excluded_records(parts, order.is_wanted())
            staging_dirs[inbox] = stack.enter_context(inbox.waiting.folder.staging())
            parts.write.partitionBy("part").parquet(staging_dirs[inbox].path)

        part_ids = {
            part_id
            for folder in staging_dirs.values()
            for part_id in folder.numbers("part")
        }
        for part_id in sorted(part_ids | {0}):
            parts = {
                inbox: folder / f"part={part_id}"
                for inbox, folder in staging_dirs.items()
            }
            is_included = part_id != _EXCLUDED_PART
            versions = {
                target: target.put(part, is_included)
                for target, part in parts.items()
                if part.exists()
            }
            if is_included:
                yield
                for inbox, version in versions.items():
                    inbox.retire(version)


def _mask_excluded_records(df: DataFrame, is_included: Column) -> DataFrame:
    """Assign excluded records to a separate partition and null out their payloads."""
    df = df.withColumn("part", when(is_included, col("part")).otherwise(_EXCLUDED_PART))
    return df.withColumn("payload", when(col("part") != _EXCLUDED_PART, col("payload")))
