"""BPE encoding and decoding using lookup tables of distinct words and token pieces.

Merging is the expensive step of BPE and words repeat across a corpus, so each distinct word is
encoded once and its token ids are joined back to every occurrence. Frequent words would be hot
keys, so they use a size-limited broadcast table. The rest are deduplicated per block of documents
and shuffled to hash buckets, which encode them and return the results in request order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, struct, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from weirline.llm import ragged
from weirline.llm.rows import (
    get_block_bytes,
    with_unique_key,
    map_slices,
    select_most_frequent,
    group_by_round_robin,
    release_memory,
    total_text_bytes,
    select_texts,
)
from weirline.llm.vocabulary import Vocabulary, split_words
from weirline.llm.words import hash_strings

# These control the broadcast table. They affect where a word is looked up, never its token ids.
MAX_FREQUENT_WORDS = 1 << 18
_FREQUENT_WORD_BYTES = 32
_SAMPLE_BYTES = 160 << 20

# Every slice builds a hash table of the frequent words, so slices should not be too small.
_SLICE_BYTES = 8 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and ``id_bytes`` (little-endian uint32).

    The ids match the tokenizer's output for the full text, without special tokens added. Null or
    empty text produces no tokens. Duplicate rows and null document ids are preserved.
    """
    texts_df = with_unique_key(select_texts(docs))
    total_bytes = total_text_bytes(texts_df)
    block_count = total_bytes // get_block_bytes(docs.sparkSession) + 1
    sample_df = texts_df.sample(min(1.0, _SAMPLE_BYTES / total_bytes), seed=1)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_words(sample_df, vocabulary, max_frequent_words)
    )

    def index_words(batch: pa.RecordBatch) -> dict:
        """Look up each word's 1-based frequency rank. Rare words get 0 and are serialized."""
        words, offsets = split_words(batch["text"])
        ranks = (
            pc.index_in(words, frequent_bc.value["word"]).fill_null(-1).to_numpy() + 1
        )
        rare_indices = np.flatnonzero(ranks == 0)
        return {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "ranks": ragged.pack(ranks, offsets),
            **_serialize_words(
                words.take(rare_indices), np.searchsorted(rare_indices, offsets)
            ),
        }

    def build_requests(block: pa.Table) -> pa.Table:
        words, buckets, _ = _bucket_rare_words(block, block_count)
        buckets, offsets = ragged.find_runs(buckets)
        block_ids = pa.repeat(block["block"][0], len(buckets))
        return pa.table(
            {"block": block_ids, "bucket": buckets, **_serialize_words(words, offsets)}
        )

    def encode_bucket(requests: pa.Table) -> pa.Table:
        words, offsets = _deserialize_words(requests)
        words = pc.dictionary_encode(words)
        ids, id_offsets = ragged.from_lists(
            vocabulary.encode(words.dictionary).take(words.indices)
        )
        return pa.table(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "ids": ragged.pack(ids.to_numpy(), id_offsets[offsets]),
                "counts": ragged.pack(np.diff(id_offsets), offsets),
            }
        )

    def assemble_token_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory()
        responses, frequent_tokens = (
            responses.sort_by("bucket"),
            frequent_bc.value["ids"],
        )
        rare_ids, counts = (
            ragged.unpack(responses[name])[0] for name in ("ids", "counts")
        )
        rare_tokens = ragged.to_lists(rare_ids, ragged.lengths_to_offsets(counts)).cast(
            frequent_tokens.type
        )
        ranks, offsets = ragged.unpack(block["ranks"])
        ranks[ranks == 0] = (
            len(frequent_tokens) + 1 + _bucket_rare_words(block, block_count)[2]
        )
        ids, id_offsets = ragged.from_lists(
            pa.concat_arrays([frequent_tokens, rare_tokens]).take(ranks - 1)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "ids": ragged.to_lists(ids, id_offsets[offsets]),
                "id_bytes": ragged.to_binary(
                    ids.to_numpy().astype("<u4"), id_offsets[offsets]
                ),
            }
        )

    words_schema = "letters binary, lengths binary"
    schema = f"key long, doc_id long, ranks binary, {words_schema}"
    indexed_df = map_slices(texts_df, index_words, schema, slice_bytes=_SLICE_BYTES)
    indexed_df = indexed_df.withColumn("block", pmod(xxhash64("key"), block_count))
    blocks = group_by_round_robin(indexed_df, "block", block_count)
    requests = blocks.applyInArrow(
        build_requests, f"block int, bucket int, {words_schema}"
    )
    responses = group_by_round_robin(requests, "bucket", block_count).applyInArrow(
        encode_bucket, "block int, bucket int, ids binary, counts binary"
    )
    return blocks.cogroup(
        group_by_round_robin(responses, "block", block_count)
    ).applyInArrow(assemble_token_ids, "doc_id long, ids array<int>, id_bytes binary")


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and rows without ids decode to an empty string. All other
    columns are preserved. The piece lookup table is no larger than the vocabulary, so it is
    broadcast and joined to the ids one batch at a time.
    """
    pieces_bc = df.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids, offsets = ragged.from_lists(batch["ids"])
        matches = pc.index_in(ids, pieces_bc.value["id"])
        offsets = ragged.lengths_to_offsets(np.asarray(matches.is_valid()))[offsets]
        pieces = ragged.to_lists(
            pieces_bc.value["piece"].take(matches.drop_null()), offsets
        )
        return {"row": batch["row"], "text": vocabulary.join_pieces(pieces)}

    passthrough_df = df.drop("ids", "text")
    schema = StructType(
        [StructField("row", passthrough_df.schema), StructField("text", StringType())]
    )
    df = df.select(
        struct(passthrough_df["*"]).alias("row"), col("ids").cast("array<int>")
    )
    return map_slices(df, decode_batch, schema, "ids").select("row.*", "text")


def _find_frequent_words(
    sample_df: DataFrame, vocabulary: Vocabulary, limit: int
) -> dict[str, pa.Array]:
    """Return ``word`` and ``ids`` of the top words repeated within a slice, most frequent first."""

    def count_repeated_words(batch: pa.RecordBatch) -> dict:
        words, counts = pc.value_counts(split_words(batch["text"])[0]).flatten()
        is_short = pc.binary_length(words).to_numpy() <= _FREQUENT_WORD_BYTES
        indices = np.flatnonzero(is_short & (counts.to_numpy() > 1))
        return {"word": words.take(indices), "count": counts.take(indices)}

    def add_token_ids(batch: pa.RecordBatch) -> dict:
        words, counts = batch.columns
        return {"word": words, "count": counts, "ids": vocabulary.encode(words)}

    schema = "word string, count long"
    counts = map_slices(
        sample_df.select("text"), count_repeated_words, schema, slice_bytes=_SLICE_BYTES
    )
    words = select_most_frequent(
        counts.groupBy("word").agg(F.sum("count").alias("count")), limit
    )
    table = map_slices(
        words, add_token_ids, f"{schema}, ids array<int>", "word"
    ).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    return {name: table[name].combine_chunks() for name in ("word", "ids")}


def _bucket_rare_words(
    block: pa.Table, bucket_count: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a block's distinct rare words, their hash buckets and each occurrence's word index.

    The word order is independent of row order, so it is deterministic across task retries.
    """
    words = pc.dictionary_encode(_deserialize_words(block)[0])
    hashes = hash_strings(words.dictionary) >> 32
    sort_keys = [("hash", "ascending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.record_batch({"hash": hashes, "word": words.dictionary}), sort_keys
    )
    buckets = (hashes[order] * bucket_count >> 32).astype(np.int32)
    return words.dictionary.take(order), buckets, np.argsort(order)[words.indices]


def _serialize_words(words: pa.Array, row_offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack each row's words into concatenated ``letters`` and ``lengths`` for a compact shuffle."""
    word_bytes, byte_offsets = ragged.from_binary(words)
    lengths = ragged.pack(np.diff(byte_offsets), row_offsets)
    return {
        "letters": ragged.to_binary(word_bytes, byte_offsets[row_offsets]),
        "lengths": lengths,
    }


def _deserialize_words(table: pa.Table) -> tuple[pa.Array, np.ndarray]:
    lengths, row_offsets = ragged.unpack(table["lengths"])
    words = ragged.to_binary(
        ragged.from_binary(table["letters"])[0], ragged.lengths_to_offsets(lengths)
    )
    return words.view(pa.string()), row_offsets
