"""Tests for the adaptive quality rules and the weakly supervised quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_prose,
    run_sql,
    split_words,
)
from tests.support import get_physical_plan
from weirline.llm import jobs, jobs_sql, quantiles, tables
from weirline.llm.quality_classifier import fit_label_model, fit_quality, score_quality
from weirline.llm.quality_rules import (
    apply_quality_rules,
    compute_text_metrics,
    sketch_ratios,
)


def reference_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def generate_corrupted_text(rng):
    """Generate text that is deliberately corrupted in one of four ways."""
    words = generate_prose(rng, rng.randint(40, 200)).split()
    return rng.choice(
        [
            " | ".join(words),
            " ".join(f"{word}$$$" for word in words),
            " ".join(f"{word.upper()}!!" for word in words[:15] * 6),
            " ".join(word for word in words[:12] for _ in range(4)),
        ]
    )


def generate_mixed_corpus(seed, size=300):
    """Generate (doc_id, text) rows in which every fifth document is corrupted."""
    rng = random.Random(seed)
    texts = (
        (
            generate_prose(rng, rng.randint(30, 300))
            if n % 5
            else generate_corrupted_text(rng)
        )
        for n in range(size)
    )
    return list(enumerate(texts))


def test_base_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(45)]
    corpus = edge_case_rows() + [
        (n, "".join(rng.choices("ab#  \n\r", k=n))) for n in range(250)
    ]
    corpus += [
        (300, " ".join(unique_words + unique_words[:5])),
        (301, " ".join(unique_words[1:] + unique_words[1:6])),
    ]
    corpus += [(302, "a " * 5), (303, "a " * 6)]
    verdicts_df = apply_quality_rules(create_documents_df(spark, corpus))
    assert collect_multiset(verdicts_df.drop("kept", "failed_rules")) == Counter(
        (doc_id, *reference_base_counts(text)) for doc_id, text in corpus
    )
    assert verdicts_df.filter("kept IS NULL OR (kept AND base_failed)").count() == 0


def test_rules_reject_only_corrupted_text_despite_many_duplicates(spark):
    corpus = generate_mixed_corpus(2) + [
        (5 * n + 1001, generate_prose(random.Random(0), 80)) for n in range(400)
    ]
    verdicts_df = apply_quality_rules(create_documents_df(spark, corpus)).select(
        "doc_id", "kept"
    )
    assert collect_multiset(verdicts_df) == Counter(
        (doc_id, doc_id % 5 != 0) for doc_id, _ in corpus
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_thresholds_adapt_to_language_and_source(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("weirline.llm.rows.BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def generate_table_text():
        return " | ".join(generate_prose(rng, 100).split())

    corpus = [(n, generate_prose(rng, 100), "en", "news") for n in range(200)]
    corpus += [(200 + n, generate_table_text(), "en", None) for n in range(60)]
    outlier_groups = [("en", "news"), ("en", "tiny source"), (None, "tiny language")]
    corpus += [
        (900 + n, generate_table_text(), *group)
        for n, group in enumerate(outlier_groups)
    ]
    rejected = (
        apply_quality_rules(create_documents_df(spark, corpus))
        .filter("NOT kept")
        .collect()
    )
    reasons = {row.doc_id: row.failed_rules for row in rejected}
    assert reasons == dict.fromkeys((900, 901, 902), ["word_length", "symbols"])


def test_duplicated_low_quality_text_does_not_skew_thresholds(spark):
    rng = random.Random(4)
    table_text = " | ".join(generate_prose(rng, 100).split())
    corpus = [
        (n, generate_prose(rng, 100) if n < 100 else table_text) for n in range(400)
    ]
    verdicts_df = apply_quality_rules(create_documents_df(spark, corpus)).select(
        "doc_id", "kept"
    )
    assert collect_multiset(verdicts_df) == Counter((n, n < 100) for n in range(400))


def test_incremental_batch_with_prior_sketches_matches_full_recompute(spark):
    rng = random.Random(5)
    existing_df = create_documents_df(
        spark, [(n, generate_prose(rng, 100)) for n in range(100)]
    )
    corrupted_texts = [" | ".join(generate_prose(rng, 100).split()) for _ in range(4)]
    batch_df = create_documents_df(
        spark, list(enumerate([*corrupted_texts, generate_prose(rng, 100)], 100))
    )
    incremental_df = apply_quality_rules(
        batch_df, earlier=sketch_ratios(compute_text_metrics(existing_df))
    )
    recomputed_df = apply_quality_rules(existing_df.union(batch_df)).filter(
        "doc_id >= 100"
    )
    assert sorted(incremental_df.collect()) == sorted(recomputed_df.collect())
    assert collect_multiset(incremental_df.filter("kept").select("doc_id")) == {
        (104,): 1
    }


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = [0.0] * 500 + np.random.default_rng(0).lognormal(0, 4, 5000).tolist()
    rows = [(n % 7, value) for n, value in enumerate([*values, None, -1.0])]
    rows = spark.createDataFrame(rows, "part int, value double")
    merged_df = quantiles.merge(
        quantiles.build_sketches(rows, ["part"], rows["value"]), []
    )
    assert collect_multiset(merged_df) == collect_multiset(
        quantiles.build_sketches(rows, [], rows["value"])
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    count, estimates = quantiles.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    exact = np.quantile(values, probabilities, method="inverted_cdf")
    assert count == len(values)
    assert all(
        abs(estimates - exact)
        <= 1.01 * quantiles.RELATIVE_ERROR * (exact + quantiles.UNIT)
    )


def test_stored_documents_match_reference_sql_without_python_udfs(spark, sample_dir):
    plan = get_physical_plan(
        compute_text_metrics(tables.read_documents(spark, sample_dir))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    counts_df = jobs.quality_verdicts(spark, sample_dir).drop("kept", "failed_rules")
    assert collect_multiset(counts_df) == collect_multiset(
        run_sql(jobs_sql.QUALITY_COUNTS, sample_dir)
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    is_good = rng.random(40_000) < 0.8
    votes = np.array([1, 1, 1, -1, -1, -1])
    vote_rates = np.array(
        [[0.05, 0.5, 0.6, 0.9, 0.6, 0.4], [0.8, 0.7, 0.6, 0.02, 0.1, 0.35]]
    )
    voted = rng.random((len(is_good), 6)) < vote_rates[is_good.astype(int)]
    model = fit_label_model(*np.unique(voted, axis=0, return_counts=True), votes)
    true_accuracies = [
        (is_good[mask] == (vote > 0)).mean() for mask, vote in zip(voted.T, votes)
    ]
    assert model.accuracies(votes) == pytest.approx(true_accuracies, abs=0.02)
    error_rate = ((model.posteriors(voted) > 0.5) != is_good).mean()
    assert error_rate < 0.5 * ((voted @ votes >= 0) != is_good).mean()


def test_classifier_generalizes_to_unseen_documents(spark):
    model = fit_quality(
        create_documents_df(spark, generate_mixed_corpus(4, 600)), max_training_rows=400
    )
    scored_df = score_quality(
        create_documents_df(spark, generate_mixed_corpus(5)), model
    )
    assert scored_df.filter("kept != (doc_id % 5 != 0)").count() <= 3


def test_classifier_agrees_with_labels_not_used_in_training(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = jobs.quality_scores(spark, data_dir).join(
        tables.read_labels(spark, data_dir), "doc_id"
    )
    confusion_matrix = collect_multiset(scored_df.select("quality", "kept"))
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
    assert confusion_matrix[1, False] < 0.03 * confusion_matrix[1, True]


def test_classifier_handles_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark, generate_mixed_corpus(6, 50) + edge_case_rows()
    )
    scored_rows = score_quality(docs_df, fit_quality(docs_df)).collect()
    assert Counter((row.doc_id,) for row in scored_rows) == collect_multiset(
        docs_df.select("doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (-5, 9001, 9002)} == {0}


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        apply_quality_rules(docs_df).count()
        == score_quality(docs_df, fit_quality(docs_df)).count()
        == 0
    )
