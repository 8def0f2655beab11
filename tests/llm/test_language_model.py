"""Test deleted interpolation against a Counter-based reference model."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    edge_case_rows,
    generate_prose,
    run_sql,
)
from tests.support import rows
from weirline.llm import jobs, jobs_sql
from weirline.llm.language_model import fit_mixture, score_documents


def trigrams(text):
    tokens = ["<start>", "<start>", *split_lowercase_words(text), "<end>"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count(texts):
    ngram_counts = Counter(
        trigram[n:] for text in texts for trigram in trigrams(text) for n in range(3)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    return ngram_counts, context_counts


def reference_estimates(trigram, ngram_counts, context_counts, vocab_size):
    """Return a token's weight bucket and its uniform, unigram, bigram and trigram estimates."""
    context_totals = [context_counts[trigram[n:-1]] for n in (2, 1, 0)]
    bucket = (
        24 + context_totals[2].bit_length()
        if context_totals[2]
        else context_totals[1].bit_length()
    )
    probs = (
        ngram_counts[trigram[2 - n :]] / max(context_totals[n], 1) for n in range(3)
    )
    return bucket, [1 / (vocab_size + 1), *probs]


def generate_markov_text(rng, num_steps):
    """Generate Markov chain text in which each word usually determines the next."""
    word_ids = [rng.randrange(60)]
    for _ in range(num_steps):
        skewed_id = int(60 * rng.random() ** 3)
        word_ids.append(
            (7 * word_ids[-1] + 1) % 60 if rng.random() < 0.7 else skewed_id
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


def test_scores_match_reference_model(spark, small_blocks):
    rng = random.Random(1)
    corpus = [
        (n, generate_markov_text(rng, 50) + " " + generate_prose(rng, 9))
        for n in range(60)
    ] + edge_case_rows()
    result = score_documents(create_documents_df(spark, corpus), col("doc_id") % 7 == 2)
    is_held_out = [
        doc_id is not None and math.fmod(doc_id, 7) == 2 for doc_id, _ in corpus
    ]
    ngram_counts, context_counts = count(
        text for (_, text), held_out in zip(corpus, is_held_out) if not held_out
    )
    num_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def build_expected_row(doc_id, text, held_out):
        unigram_counts = [ngram_counts[trigram[2:]] for trigram in trigrams(text)]
        estimates = (
            reference_estimates(trigram, ngram_counts, context_counts, vocab_size)
            for trigram in trigrams(text)
        )
        base_score = sum(
            math.log10((freq + 1) / (num_tokens + vocab_size + 1))
            for freq in unigram_counts
        )
        score = sum(
            math.log10(result.weights[bucket] @ probs) for bucket, probs in estimates
        )
        return (
            doc_id,
            held_out,
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            num_tokens,
            base_score,
            score,
        )

    expected = [
        build_expected_row(*row, held_out) for row, held_out in zip(corpus, is_held_out)
    ]
    expected = rows(pa.table(list(zip(*expected)), result.scores.columns))
    assert rows(result.scores) == [pytest.approx(row) for row in expected]

    vocabulary = [ngram[0] for ngram in ngram_counts if len(ngram) == 1] + ["<unknown>"]
    for context in [
        ("<start>", "<start>"),
        ("w1", "w8"),
        ("never", "w8"),
        ("w1", "never"),
    ]:
        estimates = (
            reference_estimates(
                (*context, word), ngram_counts, context_counts, vocab_size
            )
            for word in vocabulary
        )
        assert sum(
            result.weights[bucket] @ probs for bucket, probs in estimates
        ) == pytest.approx(1)


def test_weights_match_leave_one_out_fit_and_improve_held_out_scores(spark):
    rng = random.Random(2)
    texts = [generate_markov_text(rng, 80) for _ in range(50)]
    result = score_documents(
        create_documents_df(spark, list(enumerate(texts))), col("doc_id") >= 40
    )
    leave_one_out_estimates = []
    for n, text in enumerate(texts[:40]):
        leave_one_out_counts = count(texts[:n] + texts[n + 1 : 40])
        leave_one_out_estimates += [
            reference_estimates(trigram, *leave_one_out_counts, result.train_types)
            for trigram in trigrams(text)
        ]
    buckets, estimates = map(np.array, zip(*leave_one_out_estimates))
    expected_weights = fit_mixture(
        buckets, estimates, np.ones(len(buckets)), result.weights > 0
    )
    assert result.weights == pytest.approx(expected_weights, abs=0.06)
    held_out_rows = result.scores.filter("held_out").collect()
    assert all(row.score > 0.75 * row.base_score for row in held_out_rows)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_empty_input_and_empty_training_set(spark, order):
    assert (
        score_documents(
            create_documents_df(spark, []), lit(False), order
        ).scores.count()
        == 0
    )
    result = score_documents(create_documents_df(spark, [(1, "a b")]), lit(True), order)
    assert rows(result.scores) == [(1, True, 3, 0, 0, 0.0, 0.0)]


def test_sample_scores_match_reference_sql(spark, sample_dir):
    scores = rows(jobs.language_model_scores(spark, sample_dir).drop("score"))
    ids = [row[0] for row in scores]
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in ids]}
    )
    expected = rows(run_sql(jobs_sql.UNIGRAM_SCORES, sample_dir, folds=folds))
    assert scores == [pytest.approx(row) for row in expected]
