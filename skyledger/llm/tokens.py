"""Tokenize documents and split them into pieces, caching the encoding of each distinct word per task."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.arrays import (
    split_batches_by_size,
    to_binary_array,
    expand_ranges,
    flatten_to_bytes,
)
from skyledger.llm.corpus import null_to_empty
from skyledger.llm.vocabulary import read_vocabulary
from skyledger.session import register_module_by_value

register_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 2 * 1024**2
CACHE_BYTES, BYTES_PER_ENTRY = 80 * 1024**2, 130

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at 256.
UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_TO_CODEPOINT = [
    256 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte
    for byte in range(256)
]
# An optional space followed by UTF-8 Latin or Cyrillic letters: a word the byte-level pre-tokenizer never splits.
PLAIN_WORD = re.compile(
    rb" ?(?:[A-Za-z]+|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8\xD0\xD1][\x80-\xBF])++"
)
# UTF-8 lead bytes of those letters. The only non-letters that share them are U+00D7 and U+00F7.
IS_LETTER_LEAD = np.isin(np.arange(256), [*range(0xC3, 0xC9), 0xD0, 0xD1])
# Punctuation that never starts a contraction or appears in a special token.
IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-.:;=?@[]{}'))


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split into pieces of `max_length` tokens, with the remainder first.

    Returns one row per piece: `doc_id`, the 0-based `piece` index, its `start` token offset, its `length`, and
    the `ids` as little-endian 32-bit integers. Null or empty text yields only `end_id`. Null ids and
    duplicate rows pass through, other columns are ignored, and empty input produces empty output.
    """
    tokenize = partial(
        _tokenize_and_split_batches,
        definition=read_vocabulary(tokenizer_path),
        max_length=max_length,
        end_id=end_id,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class CachedWordEncoder(dict):
    """An encoder that reproduces a tokenizer's full-text output by concatenating cached per-word token ids.

    Texts are split only where the byte-level pre-tokenizer would split them. For any other kind of
    tokenizer, the whole text is treated as one word.
    """

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._splits_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and all(
                re.fullmatch(r"<[\w|/]+>", token.content)
                and not (token.lstrip or token.rstrip)
                for token in added_tokens
            )
        )
        self._merge = tokenizer.model.tokenize
        self._cached_bytes = 0

    def __missing__(self, word: bytes) -> bytes:
        if self._splits_words and PLAIN_WORD.fullmatch(word):
            ids = [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(BYTE_TO_CODEPOINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        if self._cached_bytes > CACHE_BYTES:
            self.clear()
            self._cached_bytes = 0
        self[word] = encoded = array("I", ids).tobytes()
        self._cached_bytes += BYTES_PER_ENTRY + len(word) + len(encoded)
        return encoded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset followed by the final end offset."""
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_words:
            is_boundary[:-1] = _find_word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded_words = pa.array(
            [self[word] for word in words.dictionary.to_numpy(False)], pa.large_binary()
        )
        ids, word_offsets = flatten_to_bytes(encoded_words.take(words.indices))
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points: where the byte-level regex starts a match and no earlier match looks past.

    These are a space before a letter or punctuation, punctuation after a letter, and both sides of a single newline.
    """
    is_ascii_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = IS_PUNCTUATION[data]
    starts_letter = is_ascii_letter.copy()
    ends_letter = is_ascii_letter.copy()
    is_multibyte_letter = IS_LETTER_LEAD[data[:-1]] & (
        (data[:-1] != 0xC3) | (data[1:] | 0x20 != 0xB7)
    )
    starts_letter[:-1] |= is_multibyte_letter
    ends_letter[1:] |= is_multibyte_letter
    starts = np.zeros(len(data), bool)
    starts[:-1] = (data[:-1] == ord(" ")) & (starts_letter | is_punctuation)[1:]
    starts[1:] |= ends_letter[:-1] & is_punctuation[1:]
    is_single_newline = (
        (ends_letter | is_punctuation)[:-2]
        & (data[1:-1] == ord("\n"))
        & starts_letter[2:]
    )
    starts[1:-1] |= is_single_newline
    starts[2:] |= is_single_newline
    return starts


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], definition: bytes, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches_by_size(batches, "text", CHUNK_BYTES):
        encoder = CachedWordEncoder(definition) if encoder is None else encoder
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_ID_DTYPE, copy=False)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_length)
        doc_indices, piece_indices = expand_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
        )
        lengths = np.minimum(ends, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": to_binary_array(
                    ids, np.cumsum(np.append(0, lengths)) * TOKEN_ID_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )
