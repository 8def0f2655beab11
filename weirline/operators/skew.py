"""Detect hot keys that are too large for one task, and join on them without straggler tasks."""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from weirline.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.weirline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Slices are hash-partitioned, which is only balanced if each partition gets many slices.
SLICES_PER_PARTITION = 16

# These cap the number of split points and the sample size, regardless of input size.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 32

PrepareFn = Callable[..., DataFrame]


@dataclass(frozen=True)
class Slices:
    """Split points that range-partition the rows of hot keys by their sort key.

    The split points (``cuts``) are sampled once and embedded in the plan as literals. Slice
    assignment is therefore deterministic across task retries, and a poor sample affects only
    performance, never results. ``partitions`` is the partition count chosen for the input size.
    """

    keys: Sequence[str]
    order: Sequence[str]
    partitions: int
    cuts: Sequence[Row] = ()

    @classmethod
    def find(
        cls,
        *sources: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        prepare: PrepareFn = lambda df: df,
    ) -> "Slices":
        """Detect keys that would fill more than two slices, and compute their split points.

        ``order`` must name non-null numeric columns. ``prepare`` derives them and the keys from
        ``sources``; it runs only on samples, to avoid parsing a whole log just to estimate skew.
        """
        spark = sources[0].sparkSession
        row_count = sum(source.count() for source in sources)
        rows_per_slice = max(
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
            row_count
            // min(SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES),
        )
        num_partitions = min(
            get_shuffle_partitions(spark), row_count // rows_per_slice + 1
        )
        if row_count <= 2 * rows_per_slice:
            return cls(keys, order, num_partitions)

        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = prepare(
            *(source.sample(step / rows_per_slice, seed=1) for source in sources)
        )
        sample_df = sample_df.select(*_sort_key_columns(keys, order))
        window = Window.partitionBy("key").orderBy(sample_df.columns)
        unbounded = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_split = (F.count("*").over(unbounded) > 2 * step) & (
            row_number().over(window) % step == 0
        )
        splits_df = (
            sample_df.withColumn("is_cut", is_split).filter("is_cut").drop("is_cut")
        )
        return cls(keys, order, num_partitions, sorted(splits_df.collect()))

    @property
    def has_hot_keys(self) -> bool:
        return bool(self.cuts)

    @property
    def has_hot_ties(self) -> bool:
        """Whether rows with the same key and sort key fill an entire slice."""
        return any(lower == upper for lower, upper in pairwise(self.cuts))

    def is_hot(self) -> Column:
        key_hashes = ", ".join(f"{key}L" for key in self._cuts_per_key()) or "null"
        return expr(f"xxhash64({', '.join(self.keys)}) in ({key_hashes})")

    def pieces(self) -> Column:
        """Return the number of slices for the row's key."""
        slice_counts = {
            str(key): count + 1 for key, count in self._cuts_per_key().items()
        }
        lookup = from_json(lit(json.dumps(slice_counts)), "map<string, int>")
        return when(
            self.is_hot(), lookup[xxhash64(*self.keys).cast("string")]
        ).otherwise(1)

    def assign(self, df: DataFrame, name: str) -> DataFrame:
        """Add a slice index: increasing with the sort key for hot keys, constant for other keys."""
        sort_key = struct(*_sort_key_columns(self.keys, self.order))
        return with_range_index(
            df, name, sort_key, [split.asDict() for split in self.cuts]
        )

    def _cuts_per_key(self) -> Counter:
        return Counter(split[0] for split in self.cuts)


def _sort_key_columns(keys: Sequence[str], order: Sequence[str]) -> list[Column]:
    order_cols = (col(name).alias(f"order_{i}") for i, name in enumerate(order))
    return [xxhash64(*keys).alias("key"), *order_cols]


def with_range_index(
    df: DataFrame, name: str, value: Column, bounds: Sequence
) -> DataFrame:
    """Add a column counting the ascending ``bounds`` that are less than or equal to ``value``.

    Uses a binary search unrolled into one projection per step, so that Spark can compile it.
    """
    # Parsed bounds have nullable fields. Cast to match, or the struct is copied at every step.
    array_type = ArrayType(df.select(value).schema[0].dataType).toNullable()
    index = col(name)
    df = df.withColumns({"_value": value.cast(array_type.elementType), name: lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = from_json(
            lit(json.dumps(bounds[2**bit - 1 :: 2 ** (bit + 1)])), array_type
        )
        in_upper_half = get(pivots, index) <= col("_value")
        df = df.withColumn(name, 2 * index + when(in_upper_half, 1).otherwise(0))
    return df.drop("_value")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    slices: Slices,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    Hot keys are salted with a hash of the ``spread_by`` column, and their lookup rows are
    replicated for every salt value. There is no broadcast hint: Spark broadcasts the lookup table
    automatically if it is small enough.
    """
    if not slices.has_hot_keys:
        return df.join(lookup_df, list(slices.keys), how)
    num_salts = slices.pieces()
    df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    lookup_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return df.join(lookup_df, [*slices.keys, "_salt"], how).drop("_salt")


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    block_rows: int = 500,
) -> DataFrame:
    """Inner-join on a key that is skewed on both sides, when every matching pair is needed.

    Each side's rows for a key are hashed into blocks by that side's column in ``ids``. Every pair
    of blocks is a separate join key, which limits a task to roughly ``block_rows`` squared matches
    at a time.
    """

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(
            ceil(F.count("*") / block_rows).cast("int").alias(name)
        )

    counts_df = count_blocks(left, "_left").join(count_blocks(right, "_right"), key)
    join_keys = [key, "_left", "_right"]

    def salt(
        df: DataFrame, id_col: str, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        df = df.join(counts_df, key).withColumn(
            salt_col, pmod(xxhash64(id_col), salt_col).cast("int")
        )
        df = df.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )
        # An explicit partition count stops Spark from coalescing small inputs with large outputs.
        return df.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    return salt(left, ids[0], "_left", "_right").join(
        salt(right, ids[1], "_right", "_left"), join_keys
    )
