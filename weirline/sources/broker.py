"""Kafka source for logs. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftleft, shiftright, when

from weirline import schemas
from weirline.frames import materialize, union_by_name
from weirline.operators.broker_order import assign_log_offsets, with_ordering_time

PARTITION_BITS = 16
BATCH_BITS = 36


@dataclass(frozen=True)
class TopicSource:
    """Reads each log from the topic of the same name, unless overridden in ``topics``.

    ``options`` are passed to Spark's Kafka source, e.g. to set credentials or the batch size.
    """

    servers: str
    topics: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, log_name: str) -> dict[str, str]:
        # Records can be ordered across partitions only within a batch, so the small
        # last-write-wins logs are read up to their latest offsets without a rate limit.
        is_rate_limited = log_name == schemas.MEASUREMENT_LOG
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topics.get(log_name, log_name),
            "startingOffsets": "earliest",
            **({"maxOffsetsPerTrigger": "20000000"} if is_rate_limited else {}),
            **self.options,
        }

    def read(self, spark: SparkSession, log_name: str) -> DataFrame:
        return (
            spark.read.format("kafka").options(**self.reader_options(log_name)).load()
        )

    def dump(self, spark: SparkSession, log_name: str) -> DataFrame:
        """Materialize a snapshot of the topic, so that the broker is read only once."""
        records_df = _with_broker_columns(
            to_log_records(self.read(spark, log_name)), lit(log_name)
        )
        return materialize(records_df.drop("log_offset"))

    def stream(self, spark: SparkSession, log_name: str) -> DataFrame:
        return (
            spark.readStream.format("kafka")
            .options(**self.reader_options(log_name))
            .load()
        )


def to_log_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the log schema.

    ``log_offset`` is unique within the topic and preserves order within each partition, but
    implies no ordering across partitions.
    """
    return kafka_df.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("log_offset"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("received_at"),
    )


def reorder_batch(decoded_df: DataFrame, batch_id: int) -> DataFrame:
    """Reassign offsets to valid registry and balance records in broker order, after earlier batches.

    These records are not necessarily keyed by station, so one station may span several partitions.
    """
    is_measurement = col("source_log") == schemas.MEASUREMENT_LOG
    other_logs_df = _with_broker_columns(
        decoded_df.filter(~is_measurement), col("source_log")
    )
    numbered_df = assign_log_offsets(
        with_ordering_time(other_logs_df), batch_id << BATCH_BITS
    )
    # Quarantined records keep their original offset, so they can be traced back to their topic.
    offset = when(col("reason").isNull(), col("log_offset")).otherwise(col("record_id"))
    renumbered_df = numbered_df.withColumn("log_offset", offset).select(
        decoded_df.columns
    )
    return union_by_name(decoded_df.filter(is_measurement), renumbered_df)


def _with_broker_columns(log_df: DataFrame, topic: Column) -> DataFrame:
    return log_df.withColumns(
        {
            "record_id": col("log_offset"),
            "topic": topic,
            "partition_id": pmod("log_offset", 2**PARTITION_BITS).cast("int"),
            "partition_offset": shiftright("log_offset", PARTITION_BITS),
        }
    )
