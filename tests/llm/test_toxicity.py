"""Tests for toxic passage detection, using synthetic text with invented insults."""

import random
import zlib
from collections import Counter
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    create_labels_df,
    edge_case_rows,
    generate_prose,
    generate_toxic_corpus,
)
from weirline.llm import jobs, tables
from weirline.llm.segments import find_maximal_segments
from weirline.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with label noise, edge-case rows and many duplicates of one toxic text."""
    duplicate_text = "harmless zorkish vrax " + generate_prose(random.Random(9), 30)
    corpus = (
        generate_toxic_corpus(1, 400)
        + [(n, duplicate_text) for n in range(1000, 1100)]
        + edge_case_rows()
    )
    labels = [(n, int((n % 8 == 0) != (n % 67 == 1))) for n in range(400)]
    labels += [(n, 1) for n in range(1000, 1100)]
    labels += [(8, 1), (9007, 0), (-5, 0), (3, None), (None, 1)]
    return fit_toxicity(
        create_documents_df(spark, corpus), create_labels_df(spark, labels)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]

    def is_proper_subspan(inner, outer):
        return inner != outer and outer[0] <= inner[0] and inner[1] <= outer[1]

    span_sums = {span: sum(scores[slice(*span)]) for span in spans}
    candidates = [
        s
        for s in spans
        if span_sums[s]
        > max([0, *(span_sums[t] for t in spans if is_proper_subspan(t, s))])
    ]
    expected = [
        (*s, span_sums[s])
        for s in candidates
        if not any(is_proper_subspan(s, other) for other in candidates)
    ]
    assert find_maximal_segments(np.array(scores, float)) == expected


def test_classifies_unseen_documents(spark, model):
    scored_df = score_toxicity(
        create_documents_df(spark, generate_toxic_corpus(2, 200)), model
    )
    assert collect_multiset(scored_df.select("doc_id", "predicted")) == Counter(
        (n, n % 8 == 0) for n in range(200)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(3)
    first = "Zorkface and vrax, zorkish"
    second = "vrax zorkling"
    text = f"é😀 {generate_prose(rng, 20_000)} {first} {generate_prose(rng, 20_000)} {second}. The end."
    corpus = [(1, text), (2, generate_prose(rng, 40_000)), (3, "harmless " * 9)]
    scored_df = score_toxicity(create_documents_df(spark, corpus), model)
    toxic_row, long_clean_row, repeated_word_row = scored_df.orderBy("doc_id").collect()
    assert [text[passage.start : passage.end] for passage in toxic_row.passages] == [
        first,
        second,
    ]
    assert (
        toxic_row.predicted,
        long_clean_row.predicted,
        repeated_word_row.predicted,
    ) == (1, 0, 0)


def test_stem_length_adapts_to_separate_shared_prefixes(spark):
    """Every form of the toxic stem is unique, and a non-toxic stem shares its prefix."""
    rng, suffixes = random.Random(5), count(1000)

    def generate_text(*stems):
        forms = [
            f"{stem}{str(next(suffixes))[::-1]}" for stem in stems for _ in range(3)
        ]
        return " ".join([generate_prose(rng, 60), *forms, generate_prose(rng, 60)])

    corpus = [
        (n, generate_text("grumbo") if n % 8 else generate_text("grumbak"))
        for n in range(160)
    ]
    corpus += [(160, generate_text("grumbak", *["jargon"] * 10))]
    labels_df = create_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(161)])
    model = fit_toxicity(create_documents_df(spark, corpus), labels_df)
    unseen_docs = list(
        enumerate(map(generate_text, ["grumbak", "grumbo", "grumbal", "jargon"]))
    )
    scored_df = score_toxicity(create_documents_df(spark, unseen_docs), model).orderBy(
        "doc_id"
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 0, 0, 0]


def test_edge_case_rows_get_minimum_score(spark, model):
    scored_rows = score_toxicity(
        create_documents_df(spark, edge_case_rows()), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )
    assert len({row.score for row in scored_rows}) == 1
    assert all(
        0 < row.score < 0.2 and row.predicted == 0 and not row.passages
        for row in scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)]])
def test_insufficient_labels_yield_no_toxic_predictions(spark, labels):
    docs_df = create_documents_df(spark, generate_toxic_corpus(4, 9))
    model = fit_toxicity(docs_df, create_labels_df(spark, labels))
    assert collect_multiset(score_toxicity(docs_df, model).select("predicted")) == {
        (0,): 9
    }


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        score_toxicity(
            docs_df, fit_toxicity(docs_df, create_labels_df(spark, [(1, 1)]))
        ).count()
        == 0
    )


def test_held_out_accuracy_on_stored_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir).join(
        tables.read_labels(spark, data_dir), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 5 == 0 for row in held_out)
    assert np.mean([row.predicted == row.toxic for row in held_out]) > 0.94
