"""Tests for packing plans and lossless packing of documents into sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_shuffle_columns
from weirline.llm import bpe, jobs, tables
from weirline.llm.cutting_stock import (
    _solve_pricing_problem,
    lower_bound,
    plan_sequences,
)
from weirline.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from weirline.session import defaults


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in packed_df.select("sequence_id", "offset", "length").collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for offsets, lengths in (zip(*sorted(chunks)) for chunks in sequences.values()):
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def reference_chunks(vocabulary, corpus, capacity):
    for doc_id, text in corpus:
        ids = vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids + [
            1
        ]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@settings(deadline=None, database=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**9)))
def test_plan_uses_each_chunk_exactly_once(histogram):
    plan = plan_sequences(histogram, 40)
    planned_counts = Counter()
    for lengths, num_sequences in plan.items():
        assert sum(lengths) <= 40 and num_sequences > 0
        for length in lengths:
            planned_counts[length] += num_sequences
    assert planned_counts == histogram
    assert plan.total() >= lower_bound(histogram, 40)


def test_linear_program_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 1,100 sequences for this input.
    assert plan_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100).total() == 900
    histogram = Counter(np.random.default_rng(1).integers(900, 1700, 20_000).tolist())
    assert plan_sequences(histogram, 4096).total() <= 1.002 * lower_bound(
        histogram, 4096
    )


def test_exact_pricing_outperforms_sampled_pricing():
    # Pricing only sampled lengths produces a plan with 2,126 sequences.
    histogram = Counter(np.random.default_rng(1).integers(150, 700, 5000).tolist())
    assert (
        plan_sequences(histogram, 1000).total() == lower_bound(histogram, 1000) == 2125
    )


@pytest.mark.parametrize("seed", range(10))
def test_pricing_all_lengths_finds_max_value_configuration(seed):
    rng = np.random.default_rng(seed)
    demand = np.zeros(41, np.int64)
    demand[rng.integers(1, 30, 6)] = rng.integers(1, 4, 6)
    lengths = np.flatnonzero(demand)
    prices = np.arange(41) + rng.normal(0, 4, 41)
    configurations = np.array(list(product(*map(range, demand[lengths] + 1))))
    max_value = (configurations[configurations @ lengths <= 40] @ prices[lengths]).max()
    assert _solve_pricing_problem(prices, demand, lengths).totals(
        prices
    ).max() == pytest.approx(max_value)


def test_packed_sequences_preserve_all_chunks(spark, vocabulary):
    rng = random.Random(1)
    corpus = edge_case_rows() + [
        (n, generate_prose(rng, rng.randint(1, 150))) for n in range(200)
    ]
    corpus += [(300, "a " * 255), (301, "a " * 256)]
    chunks_df = chunk_documents(
        bpe.encode(create_documents_df(spark, corpus), vocabulary), 1, capacity=256
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), capacity=256)
    expected = list(reference_chunks(vocabulary, corpus, 256))
    assert collect_multiset(packed_df.select(chunks_df.columns)) == Counter(expected)
    assert (
        validate_and_count_sequences(packed_df, 256)
        <= lower_bound(Counter(row[3] for row in expected), 256) + 2
    )
    unpacked = Counter(
        (doc_id, bytes(row.id_bytes[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 256])
    )
    assert unpacked == Counter((row[0], row[4]) for row in expected)


def test_packs_skewed_chunk_lengths(spark):
    chunks_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 40, 30) AS length")
    packed_df = pack_chunks(chunks_df, capacity=100)
    assert packed_df.select("id").distinct().count() == packed_df.count() == 60_000
    assert validate_and_count_sequences(packed_df, 100) == 20_000


def test_chunks_are_shuffled_once(spark):
    chunks_df = spark.range(2000).selectExpr("id", "id % 7 + 20 AS length")
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffle_columns(pack_chunks(chunks_df, capacity=100))
    assert sum("row" in columns for columns in shuffles) == 1


def test_chunks_with_duplicate_or_null_ids_get_distinct_positions(spark):
    rng = random.Random(1)
    lengths = (
        [1] * 9000 + [100] * 500 + [rng.randint(2, 99) for _ in range(1500)] + [0, None]
    )
    chunks = pa.table(
        {"doc_id": rng.choices([None, 7], k=len(lengths)), "length": lengths}
    )
    packed_df = pack_chunks(spark.createDataFrame(chunks), capacity=100)
    assert collect_multiset(packed_df.select("doc_id", "length")) == collect_multiset(
        chunks
    )
    plan = plan_sequences(Counter(filter(None, lengths)), 100)
    assert (
        validate_and_count_sequences(packed_df.filter("length > 0"), 100)
        == plan.total()
    )


def test_empty_chunks_are_unassigned_and_oversized_chunks_raise(spark):
    chunks_df = spark.createDataFrame(
        pa.table({"length": [None, 0, 5], "offset": ["old"] * 3})
    )
    assert set(collect_multiset(pack_chunks(chunks_df, 5))) == {
        (None, None, None),
        (0, None, None),
        (5, 0, 0),
    }
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_chunks(chunks_df, 4)


def test_empty_input(spark, vocabulary):
    assert jobs.sequence_layout(create_documents_df(spark, [])).count() == 0


def test_sample_documents_pack_into_minimum_sequence_count(
    spark, sample_dir, vocabulary
):
    packed_df = jobs.packed_sequences(spark, sample_dir)
    corpus = tables.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in reference_chunks(vocabulary, corpus, 4096)
    ]
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        expected
    )
    assert validate_and_count_sequences(packed_df, 4096) == -(
        -sum(row[3] for row in expected) // 4096
    )
