"""Pack tokenized documents into as few training sequences as possible.

Spark aggregates the chunks into a length histogram, from which ``cutting_stock`` plans all
sequences at once. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from weirline.frames import materialize, union_by_name
from weirline.llm.cutting_stock import Configuration, plan_sequences
from weirline.session import get_shuffle_partitions

SEQUENCE_CAPACITY = 4096
_ID_BYTES = 4

# Chunks of equal length are ranked in shards of about this many rows, so no length is a hot key.
_SHARD_ROWS = 64
_SHARDS_PER_PARTITION = 16

# Slots are range-joined to shards in bins of this many ranks, because a short length can have
# millions of slots.
_RANKS_PER_BIN = 1 << 12


def chunk_documents(
    encoded_df: DataFrame, eos_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Append ``eos_id`` to each document (``doc_id``, ``id_bytes``) and chunk it to ``capacity``.

    Returns ``doc_id``, the 0-based chunk index ``piece``, the chunk's ``start`` in the document,
    its ``length``, and its ``id_bytes`` as little-endian 32-bit integers. A document with no token
    IDs yields only the end token.
    """
    ids = col("ids")
    chunk_bytes = _ID_BYTES * capacity
    eos_bytes = lit(eos_id.to_bytes(_ID_BYTES, "little"))
    ids_with_eos = concat(coalesce("id_bytes", lit(b"")), eos_bytes)
    starts = sequence(lit(1), F.length(ids), lit(chunk_bytes))
    chunks = posexplode(
        transform(starts, lambda start: substring(ids, start, chunk_bytes))
    )
    return (
        encoded_df.select(col("doc_id").cast("long"), ids_with_eos.alias("ids"))
        .select("doc_id", chunks.alias("piece", "id_bytes"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (F.length("id_bytes") / _ID_BYTES).cast("long").alias("length"),
            "id_bytes",
        )
    )


def pack_chunks(chunks_df: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are numbered from 0 and filled without gaps. All other columns are preserved, and
    duplicate rows are packed separately. Chunks with a null or non-positive length are not packed
    and get nulls in both columns. A chunk longer than ``capacity`` raises an error.
    """
    spark = chunks_df.sparkSession
    input_df = chunks_df.drop("sequence_id", "offset")
    keyed_df = materialize(
        input_df.select(
            struct("*").alias("row"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("number"),
        )
    )
    by_length = keyed_df.filter(col("length") > 0).groupBy(
        least("length", lit(capacity + 1))
    )
    histogram = dict(by_length.count().collect())
    slots_df = _create_slots_df(spark, plan_sequences(histogram, capacity))

    # Join the slots on the same shard key used for ranking, so the chunks are shuffled only once.
    ranked_df = _rank_within_shards(keyed_df, histogram)
    rank_in_slot = col("rank") - col("first_rank")
    assigned_df = (
        ranked_df.join(_split_by_shard(slots_df, ranked_df), ["length", "shard"])
        .filter(rank_in_slot.between(0, col("times") - 1))
        .select(
            "row.*",
            (col("first_sequence") + rank_in_slot).alias("sequence_id"),
            "offset",
        )
    )
    unassigned_df = keyed_df.filter(coalesce("length", lit(0)) <= 0).select("row.*")
    return assigned_df.unionByName(unassigned_df, allowMissingColumns=True)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ``id_bytes`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "id_bytes")))
    sequences_df = (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(chunks.alias("all"))
    )
    return sequences_df.select(
        "sequence_id",
        col("all.doc_id").alias("doc_ids"),
        col("all.offset").alias("offsets"),
        aggregate("all.id_bytes", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "id_bytes"
        ),
    )


def _rank_within_shards(chunks_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Hash the chunks of each length into shards, and rank them from 0 within each shard."""
    spark = chunks_df.sparkSession
    max_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(spark)
    shard_counts = [
        (length, min(count // _SHARD_ROWS + 1, max_shards))
        for length, count in histogram.items()
    ]
    sharded_df = chunks_df.join(
        broadcast(_create_df(spark, shard_counts, "length", "shards")), "length"
    )
    sharded_df = sharded_df.withColumn("shard", pmod(xxhash64("number"), "shards"))
    rank = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("number")) - 1
    )
    return sharded_df.select("row", "length", "shard", rank.alias("rank"))


def _create_slots_df(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Return one row per configuration slot, with the range of per-length ranks assigned to it."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length in lengths:
            rows.append((length, next_rank[length], num_sequences, sequence_id, offset))
            next_rank[length] += num_sequences
            offset += length
        sequence_id += num_sequences
    return _create_df(
        spark, rows, "length", "first_rank", "times", "first_sequence", "offset"
    )


def _split_by_shard(slots_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Split the slots' rank ranges at ``shard`` boundaries and make the ranks shard-relative.

    Shards and slots both partition the ranks of a length into contiguous ranges, so the interval
    between two consecutive range starts is the intersection of one slot and one shard.
    """
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shards_df = ranked_df.groupBy("length", "shard").count()
    shards_df = shards_df.withColumn("earlier", running_total - col("count"))
    ranges_df = union_by_name(
        _explode_range_bins(shards_df, "earlier", "count"),
        _explode_range_bins(slots_df, "first_rank", "times"),
    )

    start, end = col("start"), col("end")
    window = Window.partitionBy("length", "page").orderBy(start)
    forward_fill_cols = ("shard", "earlier", "first_rank", "first_sequence", "offset")
    intervals_df = ranges_df.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in forward_fill_cols}
        | {
            "end": coalesce(
                lead(start).over(window), (col("page") + 1) * _RANKS_PER_BIN
            )
        }
    )
    return intervals_df.filter(start < end).select(
        "length",
        "shard",
        (start - col("earlier")).alias("first_rank"),
        (end - start).alias("times"),
        (col("first_sequence") + start - col("first_rank")).alias("first_sequence"),
        "offset",
    )


def _explode_range_bins(
    ranges_df: DataFrame, start_col: str, size_col: str
) -> DataFrame:
    """Explode each rank range into one row per overlapping bin (``page``), clipping ``start``."""
    bin_bounds = (
        expr(f"({rank}) div {_RANKS_PER_BIN}")
        for rank in (start_col, f"{start_col} + {size_col} - 1")
    )
    binned_df = ranges_df.withColumn("page", explode(sequence(*bin_bounds)))
    return binned_df.withColumn(
        "start", greatest(start_col, col("page") * _RANKS_PER_BIN)
    )


def _create_df(spark: SparkSession, rows: list[tuple], *column_names: str) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
