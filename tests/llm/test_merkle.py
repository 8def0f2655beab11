"""Test Merkle trees against a hashlib reference implementation."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_multiset,
    create_documents_df,
    edge_case_rows,
    generate_prose,
)
from tests.support import get_physical_plan
from weirline.llm import jobs
from weirline.llm.merkle import (
    find_changed_paragraphs,
    fingerprint_documents,
    tree_similarity,
    build_merkle_tree,
)


def reference_root_hash(text):
    def hash_node(*parts):
        return sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in re.findall(r"[^\n]+\n*|\n+", text or ""):
        sentences = re.findall(r"[^.!?]+[.!?]*\s*|[.!?]+\s*", paragraph, re.ASCII)
        assert "".join(sentences) == paragraph
        sections[-1].append(
            hash_node(
                "sentences", *(hash_node("text", sentence) for sentence in sentences)
            )
        )
        if paragraph.endswith("\n\n") or sections[-1][-1] < "2":
            sections.append([])
    return hash_node(
        "sections",
        *(hash_node("paragraphs", *section) for section in sections if section)
    )


def compare_text_pairs(spark, pairs):
    trees_df = spark.createDataFrame(pairs, "a string, b string")
    trees_df = trees_df.select(
        *(build_merkle_tree(col(name)).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    return [
        tuple(row)
        for row in trees_df.select(
            tree_similarity(a, b), find_changed_paragraphs(a, b)
        ).collect()
    ]


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    similar_texts = [
        "a. b",
        "a.  b",
        "a.\nb",
        "a.\n\nb",
        "\na. b",
        "a. b\n",
        "b\na.\n",
        "...",
        "A. b",
    ]
    corpus = edge_case_rows() + list(enumerate(similar_texts))
    actual = collect_multiset(
        fingerprint_documents(create_documents_df(spark, corpus)).drop("tree")
    )
    assert actual == Counter(
        (doc_id, reference_root_hash(text)) for doc_id, text in corpus
    )
    assert len({root for _, root in actual}) == len({text or "" for _, text in corpus})


def test_tree_diff_finds_changed_paragraphs(spark):
    rng = random.Random(1)
    lines = [generate_prose(rng, 30).replace("\n", " ") + "\n" for _ in range(200)]
    edited = [
        *lines[:20],
        "Brand new.\n",
        *lines[20:150],
        "Changed. " + lines[150],
        *lines[152:],
    ]
    reordered = lines[100:] + lines[:100]
    text = "".join(lines)
    results = compare_text_pairs(
        spark, [("".join(edited), text), ("".join(reordered), text), ("x\nx\ny", "y")]
    )
    assert [changed_indices for _, changed_indices in results] == [
        [20, 151],
        [],
        [0, 1],
    ]
    assert all(0.98 < similarity < 1 for similarity, _ in results[:2])


def test_similarity_reflects_fraction_of_shared_text(spark):
    rng = random.Random(2)
    text, other_text = (generate_prose(rng, 2000).replace("\n", " ") for _ in range(2))
    edit_length = len(text) // 4
    pairs = [
        (text, text),
        (None, ""),
        (text[:-edit_length] + other_text[:edit_length], text),
        (other_text, text),
        ("", text),
    ]
    similarities = [similarity for similarity, _ in compare_text_pairs(spark, pairs)]
    assert similarities == pytest.approx([1, 1, 0.75, 0, 0], abs=0.03)


def test_fingerprint_plan_has_no_python_udfs_or_shuffles(spark, sample_dir):
    plan = get_physical_plan(jobs.document_fingerprints(spark, sample_dir))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0
