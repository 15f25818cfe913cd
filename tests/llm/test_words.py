"""Tests for vectorised word tokenization against a regex reference."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelhouse.llm.arrays import HashIndex, mix64
from parcelhouse.llm.words import alphanumeric, blank_separated
from parcelhouse.llm.workers import slice_by_bytes

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "日",
    "7",
    " ",
    "\n",
    "\x0b",
    ".",
    "—",
    "\x00",
    "\N{NBSP}",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_ngrams_and_hashes_map_one_to_one(texts):
    expected_by_tokenizer = {
        blank_separated: [text.encode().lower().split() for text in texts],
        alphanumeric: [re.findall(r"\w+", text.lower()) for text in texts],
    }
    for tokenize, expected in expected_by_tokenizer.items():
        words = tokenize(pa.array(["left out", *texts])[1:])
        assert np.diff(words.bounds).tolist() == [len(tokens) for tokens in expected]
        for order in (1, 3):
            ngrams = [
                tuple(tokens[max(end - order, 0) : end])
                for tokens in expected
                for end in range(1, len(tokens) + 1)
            ]
            hashes = words.ngrams(order).tolist()
            assert (
                len(set(zip(ngrams, hashes, strict=True)))
                == len(set(ngrams))
                == len(set(hashes))
            )


def test_slices_are_contiguous_and_cover_all_texts():
    texts = pa.array(["", "ab", "x" * 50, "", "cd", "ef", "gh"])
    slices = slice_by_bytes(texts, 4)
    assert (slices[0].start, slices[-1].stop) == (0, len(texts)) and len(slices) > 2
    assert all(previous.stop == current.start for previous, current in pairwise(slices))
    assert slice_by_bytes(texts[:0]) == []


def test_hash_index_returns_all_matches_for_duplicate_keys():
    keys, probes = (
        mix64(np.array(values, np.uint64)) for values in ([5, 7, 5], [7, 1, 5])
    )
    assert [indices.tolist() for indices in HashIndex(keys).matches(probes)] == [
        [0, 2, 2],
        [1, 0, 2],
    ]
    assert not len(HashIndex(keys[:0]).matches(probes)[0])
