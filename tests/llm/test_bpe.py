"""Test that word-by-word BPE encoding matches tokenizing the full text."""

import random
import struct
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from weirline.llm import bpe, jobs, tables
from weirline.llm.vocabulary import Vocabulary, split_words

TEXT_FRAGMENTS = [
    *"aJΣé×÷1²'s.,!$<|> \t\n\x1c\x85\u00a0\u2003\u3000\u0301\u030c中😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def either(request, vocabulary) -> Vocabulary:
    return Vocabulary.read(request.param)


def round_trip(vocabulary, text):
    ids = vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = vocabulary.tokenizer.decode(ids, skip_special_tokens=False)
    return struct.pack(f"<{len(ids)}I", *ids), decoded


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_tokens_do_not_span_word_boundaries(either, texts):
    words, _ = split_words(pa.array(texts))
    assert either.encode(words).flatten() == either.encode(pa.array(texts)).flatten()


@pytest.mark.parametrize("frequent_words", [0, 50, 10**6])
def test_encode_and_decode_match_tokenizer(spark, small_blocks, either, frequent_words):
    rng = random.Random(1)
    texts = [
        generate_prose(rng, 50) + "".join(rng.sample(TEXT_FRAGMENTS, 9))
        for _ in range(40)
    ]
    corpus = edge_case_rows() + list(enumerate(texts))
    encoded_df = bpe.encode(create_documents_df(spark, corpus), either, frequent_words)
    assert collect_multiset(bpe.decode(encoded_df, either)) == Counter(
        (doc_id, *round_trip(either, text)) for doc_id, text in corpus
    )


def test_decode_preserves_row_boundaries_and_skips_unknown_ids(spark, vocabulary):
    token_ids = [
        None,
        [],
        [320, None, 99_999, 49_407],
        *([n, 1] * 150_000 for n in range(5)),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(pa.table({"id": range(len(token_ids)), "ids": token_ids}))
    )
    decoded = dict(
        bpe.decode(df.coalesce(1), vocabulary).select("id", "text").collect()
    )
    assert [decoded[n] for n in range(3)] == ["", "", "a</w> <|endoftext|>"]
    assert all(
        decoded[n] == vocabulary.tokenizer.decode(token_ids[n]) for n in range(3, 8)
    )


def test_empty_input(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "t.json")
    )
    with pytest.raises(ValueError, match="across words"):
        Vocabulary.read("t.json", str(tmp_path))


def test_token_digests_match_tokenizer_and_reuse_exchange(
    spark, sample_dir, vocabulary
):
    def compute_digests(text):
        id_bytes, decoded = round_trip(vocabulary, text)
        return (
            len(id_bytes) // 4,
            sha256(id_bytes).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    result_df = jobs.token_digests(spark, sample_dir)
    docs = tables.read_documents(spark, sample_dir).collect()
    assert collect_multiset(result_df) == Counter(
        (doc.doc_id, *compute_digests(doc.text)) for doc in docs
    )
    assert "ReusedExchange" in get_physical_plan(result_df)
