"""Vectorized word tokenization. Each word or n-gram is represented by a 64-bit hash of its bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    positions_in_sequence,
)
from parcelhouse.llm.workers import flatten_bytes

_SPACE = ord(" ")
_BYTES = [bytes([code]) for code in range(256)]
_WHITESPACE_TO_SPACES = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
_PUNCTUATION_TO_SPACES = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. The words of text i span `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    heads: np.ndarray

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word."""
        return ngram_hashes(self.hashes, self.bounds, order)

    def stems(self, size: int) -> np.ndarray:
        """Return a hash of each word's first `size` bytes (at most 8), or 0 for words of `size` bytes or fewer."""
        return np.where(
            self.sizes > size,
            mix64(mix64(self.heads & _LOW_BYTE_MASKS[size]) + np.uint64(size)),
            np.uint64(0),
        )


def blank_separated(texts: pa.StringArray) -> WordBatch:
    """Split texts on ASCII whitespace, lowercasing only A to Z."""
    return _split_and_hash(texts, _WHITESPACE_TO_SPACES)


def alphanumeric(texts: pa.StringArray) -> WordBatch:
    """Split texts into lowercased runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return _split_and_hash(pc.utf8_lower(cleaned), _PUNCTUATION_TO_SPACES)


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Hash each word together with up to `order - 1` preceding words from the same text."""
    ngrams = hashes
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    for _ in range(order - 1):
        contexts = np.roll(ngrams, 1) * GOLDEN_RATIO_64
        contexts[text_starts] = 0
        ngrams = mix64(contexts + hashes)
    return ngrams


def _split_and_hash(texts: pa.StringArray, translation_table: bytes) -> WordBatch:
    """Split texts into words and hash each word by mixing its 8-byte blocks with their positions and summing them."""
    data, offsets = flatten_bytes(texts)
    padded = (
        np.insert(data, offsets[:-1], _SPACE).tobytes().translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(padded, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]

    block_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    first_blocks = block_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    sums = mix64(first_blocks) + sizes.astype(np.uint64) * GOLDEN_RATIO_64

    long_word_idx = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_word_idx] - 1) // 8
    block_offsets = lengths_to_offsets(n_extra_blocks)
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    byte_pos = 8 * (positions_in_sequence(block_offsets) + 1)
    blocks = (
        block_view[starts[word_idx] + byte_pos]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - byte_pos, 8)]
    )
    sums[long_word_idx] += np.add.reduceat(
        mix64(mix64(blocks) + byte_pos.astype(np.uint64)), block_offsets[:-1]
    )
    return WordBatch(
        mix64(sums),
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
        sizes,
        first_blocks,
    )
