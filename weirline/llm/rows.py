"""Shared helpers for corpus operators: row keys, size-limited broadcasts and Arrow tasks."""

import os
from collections.abc import Callable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from weirline.frames import materialize
from weirline.session import is_local, get_shuffle_partitions

BROADCAST_BYTES = 32 << 20
SLICE_BYTES = 4 << 20
BLOCK_BYTES_SETTING = "spark.weirline.blockBytes"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_unique_key(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Add a unique, non-null ``key`` column that increases with the id.

    If all ids are unique and non-null, they are used as keys. Otherwise the rows get surrogate keys
    and are materialized: null ids sort last, and ties are broken by a hash of the row content.
    """
    row_count, distinct_id_count = df.agg(count("*"), count_distinct(id_column)).first()
    if row_count == distinct_id_count:
        return df.withColumn("key", col(id_column).cast("long"))
    # Number the rows first so the sort can spread identical rows across tasks and avoid skew.
    numbered = materialize(df.withColumn("key", monotonically_increasing_id()))
    ordered = numbered.orderBy(asc_nulls_last(id_column), xxhash64(*df.columns), "key")
    return materialize(ordered.withColumn("key", monotonically_increasing_id()))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its size is at most ``BROADCAST_BYTES``.

    Larger DataFrames use a shuffle join, where Spark splits skewed partitions.
    """
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram to avoid a sort."""
    materialized = materialize(counts)
    bucket = floor(16 * log2("count"))
    histogram = sorted(
        materialized.groupBy(bucket).agg(count("*")).collect(), reverse=True
    )
    totals = accumulate(row_count for _, row_count in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, totals)
            if total > limit
        ),
        -1,
    )
    return materialized.filter(bucket > cutoff)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``, such as in a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def configure_arrow_session(spark: SparkSession) -> None:
    """Configure a session for Arrow-based text processing.

    Unless already set, the batch size is capped at two blocks: with Spark's much larger default,
    executors retain hundreds of megabytes of native buffers. In local mode, Python workers import
    the library from the same location as the driver.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(2 * get_block_bytes(spark)))
    if is_local(spark):
        environment = spark.sparkContext.environment
        existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            [*existing_paths, str(Path(__file__).resolve().parents[2])]
        )
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    size_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of output columns, to slices of each Arrow batch.

    Each slice holds whole rows and about ``slice_bytes`` of data in ``size_column``.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            end_offsets = np.cumsum(_bytes_per_row(batch[size_column]))
            slice_ids = (
                end_offsets
                * round(end_offsets[-1] / slice_bytes)
                // (end_offsets[-1] + 1)
            )
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield pa.record_batch(func(batch[start:end]))
            del batch
            release_memory()

    configure_arrow_session(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def group_by_round_robin(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by an integer id below ``num_groups``, assigning groups to partitions round-robin.

    With so few, large groups, hash partitioning would give some tasks several times the average load.
    """
    num_partitions = min(num_groups, get_shuffle_partitions(df.sparkSession))
    df = df.withColumn(column, col(column).cast("int"))
    return df.repartitionById(num_partitions, column).groupBy(column)


def get_block_bytes(spark: SparkSession) -> int:
    """Return the block size: the bytes of text a task converts to hash bucket records at a time.

    Every block writes to every bucket. Beyond a few hundred gigabytes of input those records get
    small, and larger blocks reduce shuffle overhead. A Python worker needs about 50 times the block
    size in memory.
    """
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(SLICE_BYTES)))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size, plus a per-row overhead so empty texts also count toward blocks."""
    return docs.agg(F.sum(zeroifnull(octet_length("text")) + 8)).first()[0] or 1


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def _bytes_per_row(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
