"""Look up the training counts of the n-grams ending at each token of a corpus.

This is a join of all n-grams with their aggregated counts. Documents are hash-partitioned into
blocks of a few megabytes. Each block sends its distinct n-grams and partial counts to hash buckets,
which sum them and return the totals in request order. An n-gram is shuffled once per block
regardless of its frequency, and no task holds more than one block or bucket in memory.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from weirline.llm import ragged
from weirline.llm.rows import (
    get_block_bytes,
    map_slices,
    group_by_round_robin,
    total_text_bytes,
)
from weirline.llm.words import Words, extend_hashes

# Words use 64-bit hashes. Longer n-grams keep enough hash bits that fewer than one in 2^15
# collides, assuming at least four bytes of text per word.
_SPARE_BITS = 13
_MIN_FINGERPRINT_BITS = 40

_START, _END = np.uint64(1), np.uint64(2)


@dataclass(frozen=True)
class TokenBlock:
    """A block of tokenized documents, each terminated by an end token.

    For each order from 1, ``distinct`` holds the block's sorted n-gram fingerprints, and ``index``
    maps each token to the n-gram that ends at it.
    """

    doc_ids: pa.ChunkedArray
    is_training: np.ndarray
    bounds: np.ndarray
    distinct: list[np.ndarray]
    index: list[np.ndarray]


@dataclass(frozen=True)
class NgramCounts:
    """``of_tokens[k]`` is the training count of the (k + 1)-gram that ends at each token.

    Summing ``new_types`` over all blocks gives the training vocabulary size.
    """

    of_tokens: np.ndarray
    new_types: int


def map_blocks_with_counts(
    docs: DataFrame,
    order: int,
    func: Callable[[TokenBlock, NgramCounts], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of ``docs`` (``key``, ``doc_id``, ``text``, ``is_training``)."""
    total_bytes = total_text_bytes(docs)
    block_count = total_bytes // get_block_bytes(docs.sparkSession) + 1
    bucket_count = block_count // 2 + 1
    ngram_bits = min(
        max(total_bytes.bit_length() + _SPARE_BITS, _MIN_FINGERPRINT_BITS), 64
    )
    hash_bits = [64] + [ngram_bits] * (order - 1)

    def build_requests(rows: pa.Table) -> pa.Table:
        block = _build_token_block(rows, hash_bits)
        tables = (
            _build_count_requests(block, n, hash_bits[n], bucket_count)
            for n in range(order)
        )
        requests = pa.concat_tables(tables)
        return requests.append_column(
            "block", pa.repeat(rows["block"][0], len(requests))
        )

    def apply_with_counts(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _build_token_block(rows, hash_bits)
        responses = responses.sort_by("bucket")
        totals, _ = ragged.unpack(ragged.decompress(responses["totals"]))
        offsets = ragged.lengths_to_offsets(
            [len(distinct) for distinct in block.distinct]
        )
        counts = np.stack(
            [totals[offset:][index] for offset, index in zip(offsets, block.index)]
        )
        return func(block, NgramCounts(counts, pc.sum(responses["types"]).as_py()))

    def compress_batch(batch: pa.RecordBatch) -> dict:
        columns = {name: batch[name] for name in ("key", "doc_id", "is_training")}
        return columns | {"text": ragged.compress(pc.ascii_lower(batch["text"]))}

    compressed_df = map_slices(
        docs, compress_batch, "key long, doc_id long, is_training boolean, text binary"
    )
    compressed_df = compressed_df.withColumn(
        "block", pmod(xxhash64("key"), block_count)
    )
    blocks = group_by_round_robin(compressed_df, "block", block_count)
    requests = blocks.applyInArrow(
        build_requests, "bucket int, ngrams binary, counts binary, block int"
    )
    responses = group_by_round_robin(
        requests, "bucket", order * bucket_count
    ).applyInArrow(
        lambda bucket_requests: _build_count_responses(bucket_requests, bucket_count),
        "bucket int, block int, totals binary, types long",
    )
    responses = group_by_round_robin(responses, "block", block_count)
    return blocks.cogroup(responses).applyInArrow(apply_with_counts, schema)


def _build_token_block(rows: pa.Table, hash_bits: list[int]) -> TokenBlock:
    words = Words.split(ragged.decompress(rows["text"]).view(pa.string()))
    tokens = np.insert(words.hashes(), words.bounds[1:], _END)
    offsets = words.bounds + np.arange(len(words.bounds))
    distinct, index, ngrams = [], [], tokens
    for num_bits in hash_bits:
        if distinct:
            contexts = np.roll(ngrams, 1)
            contexts[offsets[:-1]] = _START
            ngrams = extend_hashes(contexts, tokens)
        fingerprints, inverse = np.unique(
            ngrams >> (64 - num_bits), return_inverse=True
        )
        distinct.append(fingerprints)
        index.append(inverse)
    return TokenBlock(
        rows["doc_id"], rows["is_training"].to_numpy(), offsets, distinct, index
    )


def _build_count_requests(
    block: TokenBlock, order: int, num_bits: int, bucket_count: int
) -> pa.Table:
    """Build one request per hash bucket. Each order has its own bucket range, unigrams first."""
    ngrams = block.distinct[order]
    is_training = np.repeat(block.is_training, np.diff(block.bounds))
    counts = np.bincount(block.index[order][is_training], minlength=len(ngrams))
    buckets, offsets = ragged.find_runs(
        (ngrams >> (num_bits - 32)) * bucket_count >> 32
    )
    return pa.table(
        {
            "bucket": (order * bucket_count + buckets).astype(np.int32),
            "ngrams": ragged.pack_ascending(ngrams, offsets),
            "counts": ragged.compress(ragged.pack(counts, offsets)),
        }
    )


def _build_count_responses(requests: pa.Table, bucket_count: int) -> pa.Table:
    ngrams, offsets = ragged.unpack_ascending(requests["ngrams"])
    _, index = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(index, ragged.unpack(ragged.decompress(requests["counts"]))[0])
    type_counts = np.zeros(len(requests), np.int64)
    type_counts[0] = (
        np.count_nonzero(totals) if requests["bucket"][0].as_py() < bucket_count else 0
    )
    responses = requests.select(["bucket", "block"])
    responses = responses.append_column(
        "totals", ragged.compress(ragged.pack(totals[index], offsets))
    )
    return responses.append_column("types", pa.array(type_counts))
