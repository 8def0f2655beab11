"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek-Mercer).

A token's probability interpolates a uniform estimate and the maximum-likelihood estimates of every
order. The weights are bucketed by the longest context seen in training and the logarithm of its
count. They are fitted by expectation-maximisation (EM) on leave-one-out counts, which exclude each
training document in turn.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from weirline.frames import materialize
from weirline.llm import ragged
from weirline.llm.ngram_counts import TokenBlock, NgramCounts, map_blocks_with_counts
from weirline.llm.rows import with_unique_key, map_slices

# The leave-one-out table has one cell per bucket and log2 bin of each estimate, so its size is
# bounded by the order and these two constants, regardless of corpus size.
MAX_ORDER = 3
_BUCKETS_PER_CONTEXT = 24
_POWERS = 32

# Sentinel key of an extra cell that holds the training token count and the vocabulary size.
_TOTALS_KEY = -1

_EM_ITERATIONS = 100


@dataclass(frozen=True)
class ScoringResult:
    """Per-document ``scores`` and the model's interpolation ``weights``.

    ``weights`` has one row per bucket, with columns from the uniform estimate to the highest order.
    """

    scores: DataFrame
    weights: np.ndarray
    train_tokens: int
    train_types: int


def score_documents(docs: DataFrame, held_out: Column, order: int = 3) -> ScoringResult:
    """Train on the documents that are not ``held_out``, then score all documents.

    Each text is tokenized into ASCII-lowercased words plus an end token; null or empty text yields
    only the end token. Each output row has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, an add-one unigram ``base_score`` and the model's
    ``score``. Both scores are log10 probabilities. Rows are not deduplicated, and a null
    ``held_out`` is treated as false. Without training rows, every token maps to the single unknown
    token, so all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    is_training = (~coalesce(held_out, lit(False))).alias("is_training")
    keyed_df = with_unique_key(
        docs.select(col("doc_id").cast("long"), "text", is_training)
    )
    starts = keyed_df.filter("is_training").count()
    schema = (
        "doc_id long, held_out boolean, n_tokens long, counts binary,"
        " cells array<struct<cell long, sums array<double>>>"
    )
    counts_df = map_blocks_with_counts(
        keyed_df, order, partial(_summarise_block, starts=starts), schema
    )
    # Partitions that do not fit in memory or are lost are recomputed from the shuffle files.
    counts_df.persist(StorageLevel.MEMORY_ONLY)
    try:
        weights, train_tokens, vocab_size = _fit_model(counts_df, order)

        def score_batch(batch: pa.RecordBatch) -> dict:
            counts, offsets = ragged.unpack(batch["counts"])
            counts = counts.reshape(-1, order).T
            offsets = offsets // order
            buckets, estimates = _compute_ngram_estimates(counts, offsets, starts)
            probabilities = weights[buckets, 0] / (vocab_size + 1)
            for n, estimate in enumerate(
                [counts[0] / max(train_tokens, 1), *estimates], 1
            ):
                probabilities += weights[buckets, n] * estimate
            add_one_probabilities = (counts[0] + 1) / (train_tokens + vocab_size + 1)
            return {
                name: batch[name] for name in ("doc_id", "held_out", "n_tokens")
            } | {
                "n_known": ragged.row_sums(counts[0] > 0, offsets),
                "train_tokens": np.full(len(batch), train_tokens),
                "base_score": ragged.row_sums(np.log10(add_one_probabilities), offsets),
                "score": ragged.row_sums(np.log10(probabilities), offsets),
            }

        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
            " base_score double, score double"
        )
        scores_df = materialize(
            map_slices(counts_df.drop("cells"), score_batch, schema, "counts", 2 << 20)
        )
        return ScoringResult(scores_df, weights, train_tokens, vocab_size)
    finally:
        counts_df.unpersist()


def fit_mixture(
    buckets: np.ndarray,
    estimates: np.ndarray,
    token_counts: np.ndarray,
    is_allowed: np.ndarray,
) -> np.ndarray:
    """Fit per-bucket mixture weights by EM from each cell's ``estimates`` and ``token_counts``.

    A pseudocount of one keeps the weight of every allowed component above zero.
    """
    weights = is_allowed / is_allowed.sum(axis=1, keepdims=True)
    for _ in range(_EM_ITERATIONS):
        responsibilities = weights[buckets] * estimates
        responsibilities *= (token_counts / responsibilities.sum(axis=1))[:, None]
        expected = np.stack(
            [np.bincount(buckets, r, len(weights)) for r in responsibilities.T], 1
        )
        weights = (expected + is_allowed) / (expected + is_allowed).sum(
            axis=1, keepdims=True
        )
    return weights


def _compute_ngram_estimates(
    counts: np.ndarray, offsets: np.ndarray, starts: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimates for orders 2 and above.

    The context count is the count of the (n - 1)-gram ending at the previous token. For the first
    token of a document it is ``starts``, the number of training documents.
    """
    buckets = np.zeros(counts.shape[1], np.int64)
    estimates = []
    for n in range(1, len(counts)):
        context_counts = np.roll(counts[n - 1], 1)
        context_counts[offsets[:-1]] = starts
        log2_bin = np.minimum(np.frexp(context_counts)[1], _BUCKETS_PER_CONTEXT)
        buckets = np.where(
            context_counts > 0, (n - 1) * _BUCKETS_PER_CONTEXT + log2_bin, buckets
        )
        estimates.append(
            np.minimum(counts[n], context_counts) / np.maximum(context_counts, 1)
        )
    return buckets, estimates


def _summarise_block(block: TokenBlock, counts: NgramCounts, starts: int) -> pa.Table:
    """Return one row of n-gram counts per document, with the block statistics in the first row."""
    num_docs = len(block.doc_ids)
    order = len(block.index)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.is_training,
            "n_tokens": np.diff(block.bounds),
            "counts": ragged.pack(counts.of_tokens.T.ravel(), block.bounds * order),
            "cells": ragged.pack_into_first_row(
                _compute_leave_one_out_stats(block, counts, starts), num_docs
            ),
        }
    )


def _compute_leave_one_out_stats(
    block: TokenBlock, counts: NgramCounts, starts: int
) -> pa.StructArray:
    """Bin training tokens into cells by their leave-one-document-out estimates.

    Each cell's ``sums`` holds its token count, summed unigram counts and summed higher-order
    estimates.
    """
    doc_indices = ragged.row_indices(block.bounds)
    is_training = block.is_training[doc_indices]
    doc_indices = doc_indices[is_training]
    loo_counts = counts.of_tokens[:, is_training]
    for n, ngram_indices in enumerate(block.index):
        pair_keys = (doc_indices << 32) + ngram_indices[is_training]
        _, inverse, in_doc_counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        loo_counts[n] -= in_doc_counts[inverse]

    offsets = ragged.lengths_to_offsets(np.diff(block.bounds)[block.is_training])
    cells, estimates = _compute_ngram_estimates(loo_counts, offsets, starts - 1)
    for values in (loo_counts[0], *estimates):
        log2_bin = np.minimum(np.abs(np.frexp(values)[1] - 1) + 1, _POWERS - 1)
        cells = cells * _POWERS + log2_bin * (values > 0)
    cells, cell_indices = np.unique(cells, return_inverse=True)
    sums = np.stack(
        [
            np.bincount(cell_indices, values)
            for values in (None, loo_counts[0], *estimates)
        ],
        1,
    )
    cells = np.append(cells, _TOTALS_KEY)
    sums = np.vstack(
        [sums, [len(doc_indices), counts.new_types, *[0] * len(estimates)]]
    )
    sum_lists = ragged.to_lists(
        sums.ravel().astype(float), np.arange(len(cells) + 1) * sums.shape[1]
    )
    return pa.StructArray.from_arrays([pa.array(cells), sum_lists], ["cell", "sums"])


def _fit_model(counts_df: DataFrame, order: int) -> tuple[np.ndarray, int, int]:
    """Return the fitted mixture weights, the training token count and the vocabulary size."""
    sums = (F.sum(col("sums")[n]).alias(f"sum{n}") for n in range(order + 1))
    stats = (
        counts_df.select(inline("cells"))
        .groupBy("cell")
        .agg(*sums)
        .toArrow()
        .sort_by("cell")
    )
    train_tokens, vocab_size = (
        int(stats[name][:1].to_numpy().sum()) for name in ("sum0", "sum1")
    )
    cells, sizes, unigram_sums, *ngram_sums = (
        column.to_numpy()[1:] for column in stats.columns
    )
    estimates = np.stack(
        [sizes / (vocab_size + 1), unigram_sums / max(train_tokens, 1), *ngram_sums], 1
    )
    # An estimate with an unseen context is not a valid distribution, so it gets zero weight.
    context_lengths = -(
        -np.arange((order - 1) * _BUCKETS_PER_CONTEXT + 1) // _BUCKETS_PER_CONTEXT
    )
    is_allowed = np.arange(order + 1) <= context_lengths[:, None] + (train_tokens > 0)
    weights = fit_mixture(
        cells // _POWERS**order, estimates / sizes[:, None], sizes, is_allowed
    )
    return weights, train_tokens, vocab_size
