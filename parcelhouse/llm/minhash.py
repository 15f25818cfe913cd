"""Compute shingle sets, 8-bit MinHash signatures, and join keys for a multi-index Hamming join."""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import lengths_to_offsets, distinct, mix64
from parcelhouse.llm.words import blank_separated

SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.list_(pa.int64())}
)

_SYMBOL_BITS, _MAX_CHUNK_SYMBOLS = 8, 6


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash signature layout: `chunks` integers, each packing `chunk_symbols` 8-bit MinHash values.

    By the pigeonhole principle, two signatures that differ in at most `max_distance` symbols have a chunk
    with at most `chunk_errors` differences. Masking every combination of that many symbols in every chunk
    therefore gives them a common join key (Norouzi, Punjani and Fleet, 2012).
    """

    chunks: int = 21
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_symbols <= _MAX_CHUNK_SYMBOLS:
            raise ValueError(
                f"A chunk has up to {_MAX_CHUNK_SYMBOLS} symbols, and fewer errors than symbols."
            )

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have a signature distance above `max_distance`."""
        n_symbols = self.chunks * self.chunk_symbols
        p_mismatch = (1 - similarity) * (1 - 2**-_SYMBOL_BITS)
        missed_distances = range(self.max_distance + 1, n_symbols + 1)
        return sum(
            math.comb(n_symbols, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (n_symbols - k)
            for k in missed_distances
        )

    def sketch(self, shingle_sets: list[np.ndarray]) -> pa.StructArray:
        """Compute the size, 128-bit digest and MinHash signature of each shingle set."""
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        values = np.concatenate(shingle_sets).astype(np.uint32)
        offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = mix64(
            np.arange(1, self.chunks * self.chunk_symbols + 1, dtype=np.uint64)
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * factor, offsets)
                for factor in seeds.astype(np.uint32) | 1
            ],
            1,
        )

        symbols = np.zeros((len(shingle_sets), self.chunks, 8), np.uint8)
        symbols[sizes > 0, :, : self.chunk_symbols] = mix64(min_hashes + seeds).reshape(
            -1, self.chunks, self.chunk_symbols
        )
        signatures = pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * self.chunks, symbols.view("<i8").ravel()
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, signatures], type=SKETCH_TYPE
        )

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Explode each `id` and `signature` into one join `key` per chunk and combination of masked symbols."""
        mask_positions = combinations(range(self.chunk_symbols), self.chunk_errors)
        masks = [
            ~sum(0xFF << _SYMBOL_BITS * position for position in positions)
            for positions in mask_positions
        ]
        chunks = signatures.select(
            "id", F.posexplode("signature").alias("place", "chunk")
        )
        variants = chunks.select(
            "*", F.posexplode(F.array(*map(F.lit, masks))).alias("variant", "mask")
        )
        table_id = (F.col("place") * len(masks) + F.col("variant")).cast("bigint")
        key = F.shiftleft(table_id, _SYMBOL_BITS * _MAX_CHUNK_SYMBOLS) + F.col(
            "chunk"
        ).bitwiseAND(F.col("mask"))
        return variants.select(key.alias("key"), "id")


def compute_shingle_sets(texts: pa.StringArray, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-blank text shorter than `shingle_words` has one shingle."""
    words = blank_separated(texts)
    ngrams = words.ngrams(shingle_words)
    spans = pairwise(words.bounds.tolist())
    return [
        distinct(ngrams[max(min(start + shingle_words, end) - 1, start) : end])
        for start, end in spans
    ]
