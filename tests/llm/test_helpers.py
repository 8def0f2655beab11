"""Tests for row keys, integer packing, shingles and connected components."""

import random
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, edge_case_rows, split_words
from weirline.llm import ragged
from weirline.llm.components import connected_components
from weirline.llm.rows import with_unique_key, select_most_frequent
from weirline.llm.words import Words, build_shingle_sets

INT64_VALUES = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(INT64_VALUES)))
def test_pack_unpack_round_trip(rows):
    for pack, unpack, input_rows in (
        (ragged.pack, ragged.unpack, rows),
        (
            ragged.pack_ascending,
            ragged.unpack_ascending,
            [sorted(row) for row in rows if row],
        ),
    ):
        offsets = ragged.lengths_to_offsets(
            np.array([len(row) for row in input_rows], int)
        )
        values, offsets = unpack(
            pack(np.array([*chain(*input_rows)], np.int64), offsets)[1:]
        )
        assert [
            values[start:end].tolist() for start, end in pairwise(offsets)
        ] == input_rows[1:]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\x0b\u00a0\x1c", max_size=40), min_size=1))
def test_shingle_hashes_preserve_set_sizes_and_overlap(texts):
    hashes, offsets = build_shingle_sets(Words.split(pa.array(texts, pa.string())), 3)
    actual = [set(hashes[start:end].tolist()) for start, end in pairwise(offsets)]
    words = [split_words(text) for text in texts]
    expected = [
        {tuple(w[n : n + 3]) for n in range(max(len(w) - 2, bool(w)))} for w in words
    ]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a, b in pairwise(actual)] == [
        len(a & b) for a, b in pairwise(expected)
    ]


def test_keys_are_unique_and_preserve_id_order(spark):
    rows = (
        with_unique_key(create_documents_df(spark, edge_case_rows()))
        .orderBy("key")
        .select("key", "doc_id")
        .collect()
    )
    assert len({key for key, _ in rows}) == len(edge_case_rows())
    ids = sorted(doc_id for doc_id, _ in edge_case_rows() if doc_id is not None)
    assert [doc_id for _, doc_id in rows] == [*ids, None, None]


def test_select_most_frequent_respects_limit_with_ties(spark):
    counts_df = spark.range(100).selectExpr(
        "id", "if(id < 3, 1000 * id + 50, 2) AS count"
    )
    assert sorted(row.id for row in select_most_frequent(counts_df, 10).collect()) == [
        0,
        1,
        2,
    ]
    assert select_most_frequent(counts_df, 100).count() == 100


def test_chain_and_star_components_resolve_to_min_node(spark):
    chain_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain_nodes),
        *((900, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, roots)) == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in (*range(501, 600), 900)
    ]
