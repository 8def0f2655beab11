"""Vectorized word splitting, hashing and shingling for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from weirline.llm import ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd number with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts.

    Each word is an ``index`` into ``distinct``, so string operations run once per distinct word.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace. A null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        words, offsets = ragged.from_lists(word_lists)
        encoded = pc.dictionary_encode(words)
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        index = encoded.indices.to_numpy()[is_nonempty]
        return cls(
            encoded.dictionary, index, ragged.lengths_to_offsets(is_nonempty)[offsets]
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.index]

    def total(self, distinct_word_values: pa.Array) -> np.ndarray:
        """Sum word values for each text, given one value per distinct word."""
        values = distinct_word_values.to_numpy(zero_copy_only=False)
        return ragged.row_sums(values[self.index], self.bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def extend_hashes(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return (ngram_hashes ^ (ngram_hashes >> 29)) * _HASH_MULTIPLIER + word_hashes


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``width``-word shingle hashes of each text, and their offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    # Zero-pad each text so that shingles do not cross text boundaries.
    positions = np.arange(len(words.index)) + (width - 1) * ragged.row_indices(
        words.bounds
    )
    padded = np.zeros(len(positions) + (width - 1) * len(words.bounds), np.uint64)
    padded[positions] = words.hashes()
    shingles = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        shingles = extend_hashes(shingles, padded[shift:][: len(shingles)])

    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = shingles[
        positions[
            ragged.positions_in_row(words.bounds)
            < np.repeat(shingle_counts, words.counts)
        ]
    ]
    offsets = ragged.lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        ragged.lengths_to_offsets(is_first_occurrence)[offsets],
    )
