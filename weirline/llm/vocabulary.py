"""A serializable wrapper around a public BPE tokenizer, for word-by-word encoding in tasks."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders

from weirline.llm import ragged

_WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = b".,!?;:#$%&*"

# Word boundary lookup tables. _BREAKS flags the bytes that may start a word (whitespace and
# punctuation), and _ALLOWS flags which of them may do so after a given byte: both after a letter
# or digit, and only whitespace after any other visible character.
_SPACE, _MARK = 1, 2
_BREAKS, _ALLOWS = np.zeros((2, 256), np.uint8)
_BREAKS[list(_WHITESPACE)], _BREAKS[list(_PUNCTUATION)] = _SPACE, _MARK
_ALLOWS[ord("!") :] = _SPACE
_ALLOWS[[byte for byte in range(256) if byte > 127 or chr(byte).isalnum()]] = (
    _SPACE | _MARK
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE_TEXT = "It's  a\ttest, ça va?!\n\n 42.5%; x×. I'd  go... "
_WORDS_PER_CALL = 4096


@dataclass(frozen=True)
class Vocabulary:
    """The JSON definition of a tokenizer from the ``tokenizers`` library."""

    definition: str
    decodes_bytes: bool

    @classmethod
    def read(cls, file: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Executors do not need a copy of the file. The tokenizer is rejected unless encoding word by
        word produces the same ids as encoding the whole text.
        """
        definition = Path(directory or os.environ["TOKENIZER_DIR"], file).read_text(
            "utf-8"
        )
        decoder = json.loads(definition)["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"{file} has the unsupported decoder {decoder['type']}")
        vocabulary = cls(definition, decodes_bytes=bool(decoder))
        added_tokens = vocabulary.tokenizer.get_added_tokens_decoder().values()
        probe = pa.array(
            [_PROBE_TEXT + "".join(f"a {token.content} b" for token in added_tokens)]
        )
        words, _ = split_words(probe)
        if vocabulary.encode(words).flatten() != vocabulary.encode(probe).flatten():
            raise ValueError(f"{file} has tokens that reach across words")
        return vocabulary

    @property
    def tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    def encode(self, words: pa.Array) -> pa.ListArray:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return pa.array(ids, pa.list_(pa.int32()))

    def pieces(self) -> pa.RecordBatch:
        """Return every token ``id`` with its ``piece``, including special tokens."""
        piece_to_id = self.tokenizer.get_vocab(with_added_tokens=True)
        return pa.record_batch(
            {
                "id": pa.array(piece_to_id.values(), pa.int32()),
                "piece": list(piece_to_id),
            }
        )

    def join_pieces(self, pieces: pa.ListArray) -> pa.Array:
        """Decode each list of pieces to text, joining with spaces if there is no decoder."""
        if not self.decodes_bytes:
            return pc.binary_join(pieces, " ")
        decoder = decoders.ByteLevel()
        joined = pc.binary_join(pieces, "").to_pylist()
        return pa.array([decoder.decode([text]) for text in joined], pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed BPE pre-tokenizer boundaries: before whitespace and punctuation.

    Returns the words and each text's offsets into them. Words keep their leading whitespace, so
    concatenating them reproduces the original text.
    """
    data, offsets = ragged.from_binary(texts)
    raw = data.tobytes()
    allowed_flags, break_flags = (
        np.frombuffer(raw.translate(table), np.uint8) for table in (_ALLOWS, _BREAKS)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = allowed_flags[:-1] & break_flags[1:]
    # Among non-ASCII characters, only Latin-1 letters are recognized as letters.
    ambiguous_offsets = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    last_byte = data[ambiguous_offsets - 1]
    penultimate_byte = data[ambiguous_offsets - 2]
    is_letter = (penultimate_byte == 0xC3) & (last_byte != 0x97) & (last_byte != 0xB7)
    ends_word = (break_flags[ambiguous_offsets] == _SPACE) & ~np.isin(
        penultimate_byte, _WIDE_SPACE_BYTES
    )
    is_boundary[ambiguous_offsets] = is_letter | ends_word
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return ragged.to_binary(data, word_offsets).view(pa.string()), np.searchsorted(
        word_offsets, offsets
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
