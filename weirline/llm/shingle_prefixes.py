"""Prefix filtering: find near-duplicate candidates and the rare shingles to join them on.

With all shingles ordered from rare to common, two sets that meet the similarity threshold must
share a shingle in their prefixes (the first few shingles of each). A document whose prefix shingles
occur nowhere else therefore has no near-duplicate and can be pruned. The filter is exact under any
ordering; the frequencies only keep passages shared by many documents out of the prefixes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, inline, pmod
from xxhash import xxh3_128_digest

from weirline.frames import materialize
from weirline.llm import ragged
from weirline.llm.rows import (
    get_block_bytes,
    broadcast_if_small,
    map_slices,
    select_most_frequent,
    group_by_round_robin,
)
from weirline.llm.words import Words, build_shingle_sets

# Maximum number of shingles in a bucket, per byte of block size.
_BUCKET_SHINGLES_PER_BYTE = 0.375

# Shingles shared by this many documents in one slice would be hot keys. The most frequent of them
# are counted separately and broadcast.
_MIN_COMMON_COUNT_PER_SLICE = 4
MAX_COMMON_SHINGLES = 1 << 20

# A token is a shingle's sort key: a frequency level in the high bits, then the top bits of its hash.
_HASH_BITS = 56
_FIRST_COMMON_LEVEL = 64

_PRIME = 2**31 - 1


@dataclass(frozen=True)
class ShingleConfig:
    """The shingle ``width`` in words and the minimum Jaccard similarity (``percent``) for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching documents."""
        return 1 - self.percent / 100

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_sets(Words.split(pc.ascii_lower(texts)), self.width)

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // 100 + 1


@dataclass(frozen=True)
class _CommonShingles:
    """The sorted hashes of the common shingles, and their tokens."""

    hashes: np.ndarray
    tokens: np.ndarray

    def find(self, shingles: np.ndarray) -> np.ndarray:
        """Return the index of each shingle in ``hashes``, or -1 if it is not common."""
        return (
            pc.index_in(pa.array(shingles), pa.array(self.hashes))
            .fill_null(-1)
            .to_numpy()
        )


def compute_shingle_stats(texts: DataFrame, config: ShingleConfig) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles`` and a ``digest`` of the shingle set per document.

    The ``common`` column lists the shingles that are common in each slice of the corpus.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> dict:
        shingles, bounds = config.sets(batch["text"])
        digests = map(xxh3_128_digest, np.split(shingles, bounds[1:-1]))
        distinct, run_bounds = ragged.find_runs(np.sort(shingles))
        counts = pa.record_batch(
            {"shingle": distinct.view(np.int64), "count": np.diff(run_bounds)}
        )
        common = counts.filter(
            np.diff(run_bounds) >= _MIN_COMMON_COUNT_PER_SLICE
        ).to_struct_array()
        return {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(bounds),
            "digest": list(digests),
            "common": ragged.pack_into_first_row(common, len(batch)),
        }

    schema = (
        "key long, doc_id long, n_shingles long, digest binary,"
        " common array<struct<shingle long, count long>>"
    )
    return materialize(map_slices(texts, compute_batch_stats, schema))


def find_candidates(
    texts: DataFrame,
    shingle_stats: DataFrame,
    unique_docs: DataFrame,
    config: ShingleConfig,
) -> tuple[DataFrame, DataFrame]:
    """Find the ``unique_docs`` (``key``, ``n_shingles``, ``copies``) with a shared prefix shingle.

    Returns their shingle sets (``key``, ``copies``, ``size``, ``shingles``) and their shared prefix
    tokens (``key``, ``token``).
    """
    common = texts.sparkSession.sparkContext.broadcast(
        _collect_common_shingles(shingle_stats)
    )
    total_shingles = shingle_stats.agg(F.sum("n_shingles")).first()[0] or 0
    min_buckets = int(
        total_shingles
        / (_BUCKET_SHINGLES_PER_BYTE * get_block_bytes(texts.sparkSession))
    )
    bucket_bits = min(min_buckets.bit_length(), _HASH_BITS - 32)
    texts = texts.select("key", "text")
    prefixes = materialize(
        _build_rare_prefixes(texts, unique_docs, config, common, bucket_bits)
    )

    def build_candidate_sets(batch: pa.RecordBatch) -> dict:
        shingles, bounds = config.sets(batch["text"])
        common_indices = np.split(common.value.find(shingles), bounds[1:-1])
        common_prefix_tokens = [
            np.sort(common.value.tokens[indices[indices >= 0]])[:num_missing]
            for indices, num_missing in zip(
                common_indices, batch["missing"].to_pylist()
            )
        ]
        return {
            "key": batch["key"],
            "copies": batch["copies"],
            "size": np.diff(bounds),
            "shingles": ragged.to_lists(shingles.view(np.int64), bounds),
            "tokens": pa.array(common_prefix_tokens, pa.list_(pa.int64())),
        }

    candidates = broadcast_if_small(prefixes.drop("tokens"), 64)
    schema = (
        "key long, copies long, size long, shingles array<long>, tokens array<long>"
    )
    shingle_sets = materialize(
        map_slices(texts.join(candidates, "key"), build_candidate_sets, schema)
    )
    tokens = prefixes.select("key", "tokens").union(
        shingle_sets.select("key", "tokens")
    )
    return shingle_sets.drop("tokens"), tokens.select(
        "key", explode("tokens").alias("token")
    )


def _collect_common_shingles(shingle_stats: DataFrame) -> _CommonShingles:
    counts = (
        shingle_stats.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    table = select_most_frequent(counts, MAX_COMMON_SHINGLES).toArrow()
    hashes = table["shingle"].to_numpy().view(np.uint64)
    levels = _FIRST_COMMON_LEVEL + np.log2(table["count"].to_numpy()).astype(np.int64)
    return _CommonShingles(
        hashes, levels << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).astype(np.int64)
    )


def _build_rare_prefixes(
    texts: DataFrame,
    unique_docs: DataFrame,
    config: ShingleConfig,
    common: Broadcast,
    bucket_bits: int,
) -> DataFrame:
    """Return each prefix's shared ``tokens`` and the number ``missing`` for lack of rare shingles.

    Shingles are shuffled to hash buckets and counted, then the results are regrouped by document.
    Within a bucket, a shingle is identified by a 32-bit fingerprint. Colliding shingles are counted
    together, which can only add candidates.
    """
    num_groups = (1 << bucket_bits) + 1

    def build_postings(batch: pa.RecordBatch) -> dict:
        batch = batch.sort_by("key")
        shingles, bounds = config.sets(batch["text"])
        is_rare = common.value.find(shingles) < 0
        doc_keys = np.repeat(batch["key"].to_numpy(), np.diff(bounds))[is_rare]
        hashes = shingles[is_rare] >> (32 - bucket_bits)
        order = _stable_argsort((hashes >> 32).astype(np.int64))
        buckets, bounds = ragged.find_runs(hashes[order] >> 32)
        return {
            "bucket": buckets.astype(np.int64),
            "owners": ragged.pack_ascending(doc_keys[order], bounds),
            "slots": ragged.to_binary(hashes[order].astype(np.uint32), bounds),
        }

    def count_shingles(postings: pa.Table) -> pa.Table:
        """For each document, emit a token per shared shingle and the negated count of unshared ones."""
        doc_keys, _ = ragged.unpack_ascending(postings["owners"])
        fingerprints = ragged.from_binary(postings["slots"])[0].view(np.uint32)
        _, inverse, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        levels = (2 * np.log2(counts[inverse[is_shared]])).astype(np.int64)
        tokens = (
            levels << _HASH_BITS
            | postings["bucket"][0].as_py() << 32
            | fingerprints[is_shared]
        )
        unshared_keys, run_bounds = ragged.find_runs(np.sort(doc_keys[~is_shared]))
        doc_keys = np.append(doc_keys[is_shared], unshared_keys)
        payloads = np.append(tokens, -np.diff(run_bounds))
        order = np.argsort(doc_keys)
        order = order[_stable_argsort(doc_keys[order] % _PRIME % num_groups)]
        group_ids, bounds = ragged.find_runs(doc_keys[order] % _PRIME % num_groups)
        packed = ragged.pack_ascending(doc_keys[order], bounds), ragged.to_binary(
            payloads[order], bounds
        )
        return pa.table([group_ids, *packed], ["group", "owners", "news"])

    def select_prefix_tokens(docs: pa.Table, bucket_results: pa.Table) -> pa.Table:
        doc_keys, _ = ragged.unpack_ascending(bucket_results["owners"])
        payloads = ragged.from_binary(bucket_results["news"])[0].view(np.int64)
        row_idx = pc.index_in(pa.array(doc_keys), docs["key"]).fill_null(-1).to_numpy()
        is_unshared = (row_idx >= 0) & (payloads < 0)
        is_shared = (row_idx >= 0) & (payloads > 0)
        num_unshared = np.bincount(
            row_idx[is_unshared], -payloads[is_unshared], len(docs)
        ).astype(np.int64)
        num_needed = np.maximum(
            config.prefix_lengths(docs["n_shingles"].to_numpy()) - num_unshared, 0
        )
        row_idx = row_idx[is_shared]
        tokens = payloads[is_shared]
        order = np.lexsort((tokens, row_idx))
        num_shared = np.bincount(row_idx, minlength=len(docs))
        tokens = tokens[order][
            ragged.positions_in_row(ragged.lengths_to_offsets(num_shared))
            < num_needed[row_idx[order]]
        ]
        num_selected = np.minimum(num_shared, num_needed)
        result = {
            "key": docs["key"],
            "copies": docs["copies"],
            "missing": num_needed - num_selected,
            "tokens": ragged.to_lists(tokens, ragged.lengths_to_offsets(num_selected)),
        }
        return pa.table(result).filter(num_needed > 0)

    schema = "bucket long, owners binary, slots binary"
    postings = map_slices(
        texts, build_postings, schema, slice_bytes=get_block_bytes(texts.sparkSession)
    )
    bucket_results = group_by_round_robin(
        postings, "bucket", 1 << bucket_bits
    ).applyInArrow(count_shingles, "group long, owners binary, news binary")
    docs = unique_docs.select(
        "key",
        "n_shingles",
        "copies",
        pmod(pmod("key", _PRIME), num_groups).alias("group"),
    )
    return (
        group_by_round_robin(docs, "group", num_groups)
        .cogroup(group_by_round_robin(bucket_results, "group", num_groups))
        .applyInArrow(
            select_prefix_tokens,
            "key long, copies long, missing long, tokens array<long>",
        )
    )


def _stable_argsort(group_ids: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small integers using a plain sort, which is several times faster."""
    return np.sort(group_ids << 32 | np.arange(len(group_ids))) & 0xFFFFFFFF
