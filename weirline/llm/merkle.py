"""Fingerprint documents as Merkle trees of sentences, paragraphs, sections and a root.

Equal root hashes mean equal texts. When roots differ, the differing branches locate the edits and
the shared nodes measure similarity. Everything is built from column expressions run in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from weirline.llm.rows import let

# Both patterns keep the separators, so every character belongs to exactly one leaf.
_PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"
_SENTENCE_PATTERN = r"[^.!?]++[.!?]*+\s*+|[.!?]++\s*+"

# Content-defined chunking: a section ends at a blank line, or after a paragraph whose hash is below
# this threshold (one in eight). Inserting a paragraph thus never shifts other sections' boundaries.
_SECTION_END_HASH_THRESHOLD = "2"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``tree`` for every row, including duplicates."""
    trees_df = docs.select("doc_id", build_merkle_tree(col("text")).alias("tree"))
    return trees_df.select("doc_id", col("tree.hash").alias("fingerprint"), "tree")


def build_merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text. Null is treated as empty text, whose root has no sections.

    Every node has a SHA-256 ``hash``. The root contains ``sections``, sections contain
    ``paragraphs`` with their ``number`` in the text, and paragraphs contain ``sentences`` with
    their ``size`` in code points.
    """
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    return _build_parent_node(
        "sections",
        let(transform(paragraphs, _build_paragraph_node), _build_section_nodes),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the weighted Dice coefficient of two trees' nodes, from 0 to 1.

    Sentences are weighted by length and all other nodes have weight 1. The result therefore
    approximates the fraction of shared text, and is 1 only for identical texts.
    """

    def sum_weights(nodes: Column) -> Column:
        weights = transform(
            nodes, lambda node: substring_index(node, ":", 1).cast("long")
        )
        return aggregate(weights, lit(0).cast("long"), lambda acc, weight: acc + weight)

    def compute_dice(left: Column, right: Column) -> Column:
        return (
            2
            * sum_weights(array_intersect(left, right))
            / (sum_weights(left) + sum_weights(right))
        )

    similarity = let(
        _distinct_weighted_nodes(tree),
        lambda left: let(
            _distinct_weighted_nodes(other), lambda right: compute_dice(left, right)
        ),
    )
    return when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def find_changed_paragraphs(tree: Column, other: Column) -> Column:
    """Return the 0-based indices of paragraphs in ``tree`` added or edited relative to ``other``.

    Only sections that differ are compared. Paragraphs that only moved are not reported.
    """
    left = _find_unmatched_nodes(tree["sections"], other["sections"])["paragraphs"]
    right = _find_unmatched_nodes(other["sections"], tree["sections"])["paragraphs"]
    return sort_array(_find_unmatched_nodes(flatten(left), flatten(right))["number"])


def _build_paragraph_node(text: Column, number: Column) -> Column:
    sentences = transform(
        regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0),
        lambda s: struct(_hash_node("text", s).alias("hash"), length(s).alias("size")),
    )
    return _build_parent_node(
        "sentences",
        sentences,
        number.alias("number"),
        text.endswith("\n\n").alias("before_gap"),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["number"] == size(paragraphs) - 1
        return (
            paragraph["before_gap"]
            | (paragraph["hash"] < _SECTION_END_HASH_THRESHOLD)
            | is_last
        )

    def split_sections(end_indices: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = coalesce(get(end_indices, index - 1) + 1, lit(0))
            children = transform(
                sequence(start, end), lambda number: paragraphs[number]
            )
            return _build_parent_node("paragraphs", children)

        return transform(end_indices, build_section)

    return let(F.filter(paragraphs, is_section_end)["number"], split_sections)


def _build_parent_node(kind: str, children: Column, *fields: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        return struct(
            _hash_node(kind, nodes["hash"]).alias("hash"), *fields, nodes.alias(kind)
        )

    return let(children, build_node)


def _hash_node(kind: str, content: Column) -> Column:
    """Hash content with ``kind`` as a domain separator, so leaves and internal nodes differ."""
    return sha2(concat_ws(":", lit(kind), content), 256)


def _distinct_weighted_nodes(tree: Column) -> Column:
    """Return distinct nodes as ``weight:hash`` strings, which Spark intersects in linear time."""
    paragraphs = flatten(tree["sections"]["paragraphs"])
    internal_hashes = concat(
        array(tree["hash"]), tree["sections"]["hash"], paragraphs["hash"]
    )
    leaves = transform(
        flatten(paragraphs["sentences"]),
        lambda leaf: concat_ws(":", leaf["size"].cast("string"), leaf["hash"]),
    )
    return array_union(
        leaves, transform(internal_hashes, lambda h: concat(lit("1:"), h))
    )


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash is not in ``other_nodes``, using a sort-based anti join."""

    def to_entry(node: Column, index: Column) -> Column:
        return struct(node["hash"].alias("hash"), index.alias("at"))

    other_entries = transform(other_nodes, lambda node: to_entry(node, lit(-1)))
    entries = concat(other_entries, transform(nodes, to_entry))

    def find_unmatched_indices(sorted_entries: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["hash"].eqNullSafe(get(sorted_entries, index - 1)["hash"]), index
            )

        def collect_unmatched_runs(run_starts: Column) -> Column:
            def expand_if_unmatched(first: Column, index: Column) -> Column:
                last = coalesce(get(run_starts, index + 1), size(sorted_entries)) - 1
                indices = transform(
                    sequence(first, last), lambda n: sorted_entries[n]["at"]
                )
                return when(sorted_entries[first]["at"] >= 0, indices)

            return flatten(array_compact(transform(run_starts, expand_if_unmatched)))

        return let(
            array_compact(transform(sorted_entries, mark_run_start)),
            collect_unmatched_runs,
        )

    unmatched_indices = let(sort_array(entries), find_unmatched_indices)
    return let(
        nodes,
        lambda bound_nodes: transform(unmatched_indices, lambda i: bound_nodes[i]),
    )
