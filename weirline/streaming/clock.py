"""A quorum-based stream clock that neither a single sender nor wall-clock time can advance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    unix_millis,
    zeroifnull,
)

from weirline.frames import cached, create_single_row_df, union_by_name
from weirline.functions.instants import truncate_to_hour
from weirline.operators.series import Series, running_sum
from weirline.operators.skew import with_range_index
from weirline.session import run_concurrently
from weirline.streaming.job import StreamJob


@dataclass(frozen=True)
class ClockTicks:
    """Clock times for a batch, starting at ``times_ms[0]`` and advancing at each of ``offsets``.

    The time is None until the clock first advances.
    """

    offsets: list[int]
    times_ms: list[int | None]

    def read_off(self, records: DataFrame) -> DataFrame:
        """Add ``clock_ms``, the clock time at each record's offset."""
        time_literals = ", ".join(
            "null" if time_ms is None else f"{time_ms}L" for time_ms in self.times_ms
        )
        indexed = with_range_index(records, "clock_ms", col("log_offset"), self.offsets)
        return indexed.withColumn(
            "clock_ms", expr(f"bigint(array({time_literals})[clock_ms])")
        )


class QuorumClock:
    """Advances to an hour at the record that completes a quorum of stations reporting in that hour.

    A quorum is at least ``min_stations`` and at least ``percent`` of all stations seen so far. The
    time at a record depends only on preceding records, so it is independent of batch boundaries.
    The state holds the known stations and which of them have reported in hours not yet reached.
    """

    def __init__(self, job: StreamJob, min_stations: int, percent: int):
        self._quorum = greatest(lit(100 * min_stations), col("known") * percent)
        self._clock = job.feed("clock", "now_ms bigint, known bigint")
        self._ahead = job.feed("senders_ahead", "code string, hour_ms bigint")
        self._stations = job.table("senders", "code string", "code")

    def advance(self, records: DataFrame, version: int) -> ClockTicks:
        """Advance the clock over a batch with ``code``, ``log_offset`` and ``received_at`` columns."""
        spark = records.sparkSession
        hour = col("hour_ms")
        now_ms, station_count = self._clock.read_previous(version).first() or (None, 0)
        pending_votes = self._ahead.read_previous(version)
        hour_ms = unix_millis(truncate_to_hour(unix_millis("received_at"))).alias(
            "hour_ms"
        )
        first_offsets = records.groupBy("code", hour_ms).agg(
            F.min("log_offset").alias("log_offset")
        )
        known_stations = self._stations.read(version - 1, records.select("code"))
        is_first_seen = col("was_heard").isNull() & (
            col("log_offset") == F.min("log_offset").over(Window.partitionBy("code"))
        )
        votes = (
            first_offsets.join(pending_votes, pending_votes.columns, "anti")
            .join(known_stations.withColumn("was_heard", lit(True)), "code", "left")
            .select(
                "code", hour, "log_offset", is_first_seen.cast("int").alias("debuts")
            )
        )
        with cached(votes):
            ticks = ClockTicks([], [now_ms])
            for offset, quorum_hour_ms in sorted(
                self._hours_reached(votes, pending_votes, station_count).collect()
            ):
                if now_ms is None or quorum_hour_ms > now_ms:
                    ticks.offsets.append(offset)
                    ticks.times_ms.append(now_ms := quorum_hour_ms)
            new_stations = votes.filter("debuts = 1")
            state = create_single_row_df(
                spark, now_ms=now_ms, known=station_count + new_stations.count()
            )
            remaining_votes = union_by_name(pending_votes, votes).filter(
                coalesce(hour > now_ms, lit(True))
            )
            run_concurrently(
                spark,
                lambda: self._clock.replace(state, version),
                lambda: self._ahead.replace(remaining_votes, version),
                lambda: self._stations.upsert(new_stations, version),
            )
        return ticks

    def _hours_reached(
        self, votes: DataFrame, pending_votes: DataFrame, station_count: int
    ) -> DataFrame:
        """Return the offset at which each hour first reaches quorum, one row per calendar hour."""
        single_key_votes = votes.withColumn("log", lit(0))
        running_counts = Series.over(
            single_key_votes, keys=["log"], order=["log_offset"]
        )
        running_counts = running_counts.scan(
            debuts_so_far=running_sum(col("debuts"))
        ).rows
        by_hour = Series.over(running_counts, keys=["hour_ms"], order=["log_offset"])
        pending_counts = pending_votes.groupBy("hour_ms").agg(
            count("*").alias("earlier")
        )
        return (
            by_hour.scan(senders=running_sum(lit(1)))
            .rows.join(pending_counts, "hour_ms", "left")
            .withColumn("known", col("debuts_so_far") + station_count)
            .filter(100 * (col("senders") + zeroifnull("earlier")) >= self._quorum)
            .groupBy("hour_ms")
            .agg(F.min("log_offset").alias("log_offset"))
            .select("log_offset", "hour_ms")
        )
