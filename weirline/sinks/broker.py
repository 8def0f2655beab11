"""Kafka sink for keyed messages. Requires Spark's ``spark-sql-kafka-0-10`` package."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    max_by,
    percentile_approx,
    struct,
    when,
)

from weirline.folders import get_shared_folder
from weirline.operators.skew import with_range_index
from weirline.sinks.tables import Feed

# Producer settings: full acknowledgement, three retries, 1 ms linger and idempotent writes.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "1",
    "kafka.enable.idempotence": "true",
}


@dataclass(frozen=True)
class Outbound:
    """An output's ``messages``, with the numeric ``order`` columns that define per-key ordering."""

    name: str
    messages: DataFrame
    order: Sequence[str] = ()

    @classmethod
    def of(cls, feed: Feed, version: int, *order_cols: str) -> "Outbound":
        return cls(feed.name, feed.read_version(version), order_cols)


@dataclass(frozen=True)
class TopicSink:
    """Publishes each output to the topic of the same name, unless overridden in ``topics``.

    Spark's Kafka writes are at-least-once: a retried task or batch resends its messages.
    """

    servers: str
    topics: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    wave_rows: int = 5_000_000

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def records(self, output_name: str, messages_df: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema, with ``log_offset`` as a header if present."""
        columns = [
            lit(self.topics.get(output_name, output_name)).alias("topic"),
            col("record_key").cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
        ]
        if "log_offset" in messages_df.columns:
            offset = col("log_offset").cast("string").cast("binary").alias("value")
            header = struct(lit("log_offset").alias("key"), offset)
            columns.append(array(header).alias("headers"))
        return messages_df.select(columns)

    def send(self, records_df: DataFrame) -> None:
        records_df.write.format("kafka").options(**self.writer_options()).save()

    def publish(self, output: Outbound) -> None:
        """Publish messages, preserving per-key order.

        Only one task writes a given key at a time. A hot key with more than ``wave_rows`` messages
        is sent in sequential chunks, so that no task has to sort all of it or resend it on retry.
        """
        if not output.order:
            self.send(self.records(output.name, output.messages))
            return
        # Null keys need no ordering, so salt them to spread their messages across all tasks.
        salt = when(col("record_key").isNull(), col(output.order[0]))
        for chunk_df in self._waves(output.messages, output.order[0]):
            sorted_df = chunk_df.repartition("record_key", salt).sortWithinPartitions(
                *output.order
            )
            self.send(self.records(output.name, sorted_df))

    def _waves(self, messages_df: DataFrame, order_col: str) -> Iterator[DataFrame]:
        key_counts_df = (
            messages_df.dropna(subset="record_key").groupBy("record_key").count()
        )
        max_count, hot_key = key_counts_df.agg(
            F.max("count"), max_by("record_key", "count")
        ).first()
        num_chunks = math.ceil((max_count or 0) / self.wave_rows)
        if num_chunks < 2:
            yield messages_df
            return
        quantiles = percentile_approx(
            order_col, [n / num_chunks for n in range(1, num_chunks)], 100 * num_chunks
        )
        (boundaries,) = (
            messages_df.filter(col("record_key") == hot_key).agg(quantiles).first()
        )
        with get_shared_folder(messages_df.sparkSession).staging() as staging_dir:
            chunked_df = with_range_index(
                messages_df, "wave", col(order_col), boundaries
            )
            chunked_df.write.partitionBy("wave").parquet(staging_dir.path)
            for chunk_id in staging_dir.numbers("wave"):
                reader = messages_df.sparkSession.read.schema(messages_df.schema)
                yield reader.parquet((staging_dir / f"wave={chunk_id}").path)
