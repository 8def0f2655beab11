"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    split_lowercase_words,
    edge_case_rows,
    generate_prose,
    run_sql,
)
from weirline.llm import jaccard_join, jobs, jobs_sql
from weirline.llm.jaccard_join import near_duplicates
from weirline.llm.shingle_prefixes import ShingleConfig
from weirline.llm.voronoi import RegionJoin


def brute_force_jaccard_join(corpus, shingling=ShingleConfig()):
    width, shingle_sets = shingling.width, []
    for words in (split_lowercase_words(text) for _, text in corpus):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[n : n + width]) for n in starts})
    link_counts, components = Counter(), [{n} for n in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= shingling.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            merged = components[a] | components[b]
            components = [
                merged if n in merged else component
                for n, component in enumerate(components)
            ]
    component_ids = [
        min({corpus[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[n]), component_ids[n], link_counts[n])
        for n, row in enumerate(corpus)
    ]


def generate_variants(rng, num_variants, num_words, max_edits):
    base_words = generate_prose(rng, num_words).split()
    for _ in range(num_variants):
        words = list(base_words)
        for _ in range(rng.randint(0, max_edits)):
            words[rng.randrange(num_words)] = f"edit{rng.randrange(3)}"
        yield " ".join(words)


def generate_overlapping_clusters(rng, num_docs):
    """Generate well-separated clusters of texts that still share their rarest shingles."""
    passages = [generate_prose(rng, 30) for _ in range(6)]
    return [
        " ".join([*rng.sample(passages, 2), f"end{rng.randrange(9)}"])
        for _ in range(num_docs)
    ]


def generate_adversarial_corpus():
    rng = random.Random(1)
    source_words = generate_prose(rng, 500).split()
    boilerplate = generate_prose(rng, 70)
    threshold_words = [f"w{n}" for n in range(14)]
    texts = [
        *generate_variants(rng, 70, 100, 3),
        *generate_variants(rng, 50, 400, 1),
        *generate_overlapping_clusters(rng, 150),
        *(" ".join(source_words[start : start + 80]) for start in range(0, 400, 7)),
        *(
            f"{boilerplate} {generate_prose(rng, rng.randint(1, 40))}"
            for _ in range(40)
        ),
        *(
            text
            for _ in range(20)
            for text in generate_variants(rng, 2, rng.randint(3, 90), 1)
        ),
        *(" ".join(threshold_words[:size]) for size in (14, 12, 10, 4, 4, 3)),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_and_link_counts_match_brute_force(spark):
    corpus = generate_adversarial_corpus() + edge_case_rows()
    assert collect_multiset(
        near_duplicates(create_documents_df(spark, corpus))
    ) == Counter(brute_force_jaccard_join(corpus))


@pytest.mark.parametrize(
    "shingling", [ShingleConfig(), ShingleConfig(width=2, percent=60)]
)
def test_small_regions_and_buckets_do_not_change_results(
    spark, small_blocks, monkeypatch, shingling
):
    monkeypatch.setattr("weirline.llm.rows.BROADCAST_BYTES", 0)
    monkeypatch.setattr("weirline.llm.shingle_prefixes.MAX_COMMON_SHINGLES", 200)
    corpus = [(7 * n - 900, text) for n, text in generate_adversarial_corpus()]
    result_df = near_duplicates(
        create_documents_df(spark, corpus), shingling, region_rows=12
    )
    assert collect_multiset(result_df) == Counter(
        brute_force_jaccard_join(corpus, shingling)
    )


def test_components_match_brute_force_without_link_counts(spark):
    corpus = generate_adversarial_corpus()
    result_df = near_duplicates(
        create_documents_df(spark, corpus), count_links=False, region_rows=12
    )
    assert collect_multiset(result_df) == Counter(
        row[:3] for row in brute_force_jaccard_join(corpus)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    corpus = list(enumerate(generate_variants(random.Random(5), 3000, 100, 2)))
    original_shard_pairs = jaccard_join._shard_pairs
    captured_dfs = []

    def capture_shard_pairs(*args):
        captured_dfs.append(original_shard_pairs(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_shard_pairs", capture_shard_pairs)
    result_df = near_duplicates(
        create_documents_df(spark, corpus), count_links=False, region_rows=50
    )
    assert collect_multiset(result_df.select("component_id")) == {(0,): 3000}
    assert captured_dfs and sum(df.count() for df in captured_dfs) < 3 * len(corpus)


@pytest.mark.parametrize("seed", range(4))
def test_region_splitting_counts_each_pair_exactly_once(seed, monkeypatch):
    rng = random.Random(seed)
    texts = generate_overlapping_clusters(rng, 200) + [
        text for _ in range(3) for text in generate_variants(rng, 99, 60, 2)
    ]
    rng.shuffle(texts)
    region = RegionJoin(
        *ShingleConfig().sets(pa.array(texts)),
        np.ones(len(texts), int),
        ShingleConfig(),
    )
    monkeypatch.setattr(region, "join", Mock(wraps=region.join))
    region.join(np.arange(len(texts)), np.zeros(len(texts), np.int64))
    expected = [row[2:] for row in brute_force_jaccard_join(list(enumerate(texts)))]
    assert list(zip(region.roots.tolist(), region.links.tolist())) == expected
    assert region.join.call_count > 1


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")], [(1, "alone")]])
def test_corpus_without_near_duplicates(spark, corpus):
    assert collect_multiset(
        near_duplicates(create_documents_df(spark, corpus))
    ) == Counter(brute_force_jaccard_join(corpus))


def test_sample_components_match_reference_sql(spark, sample_dir):
    components_df = jobs.near_duplicate_groups(spark, sample_dir)
    assert collect_multiset(components_df) == collect_multiset(
        run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    )
