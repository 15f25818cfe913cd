"""Bloom filters that prune rows before the shuffle in joins and duplicate detection.

The filter is stored as a table of 64-bit words, small enough to broadcast regardless of the number of keys.
It has no false negatives but allows false positives, so its matches need an exact check afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.operators.joins import (
    BROADCAST_ROWS,
    having_match,
    repartition_if_large,
)
from parcelhouse.sources.scratch import materialize

# Gives a false positive rate of about 1%. The rate rises once the word count reaches its cap.
_KEYS_PER_WORD = 4

# Fingerprint layout: three 6-bit fields select bits within a word, and the other 22 bits select the word.
_BIT_CHOICES = (0, 6, 12)
_WORD_CHOICE = 18
_FINGERPRINT_BITS = 40


@dataclass(frozen=True)
class _Sieve:
    words: DataFrame
    size: int

    @classmethod
    def of(cls, fingerprints: DataFrame) -> "_Sieve":
        num_words = min(fingerprints.count() // _KEYS_PER_WORD + 1, BROADCAST_ROWS)
        fingerprint = F.col("fingerprint")
        words = fingerprints.groupBy(_word(fingerprint, num_words).alias("_word")).agg(
            F.bit_or(_bits(fingerprint)).alias("_bits")
        )
        return cls(words, num_words)

    def flag(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        fingerprint = _fingerprint(key)
        joined = df.join(
            F.broadcast(self.words),
            _word(fingerprint, self.size) == F.col("_word"),
            "left",
        )
        unset_bits = F.bitwise_not(F.coalesce("_bits", F.lit(0)))
        return joined.withColumn(
            flag_col, _bits(fingerprint).bitwiseAND(unset_bits) == 0
        ).drop("_word", "_bits")


def bloom_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi join like `having_match`, applying a Bloom filter first so that few unmatched rows are shuffled.

    Use when `keys` is cheap to scan and matches few rows.
    """
    bloom_filter = _Sieve.of(keys.select(_fingerprint(key).alias("fingerprint")))
    return having_match(
        bloom_filter.flag(df, key, "_passes").filter("_passes").drop("_passes"),
        keys,
        key,
    )


def flag_possible_duplicates(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Flag every row with a duplicate key, allowing a few false positives.

    `df` should be cheap to scan. Only a short fingerprint of each key is shuffled.
    """
    fingerprints = repartition_if_large(
        df.select(_fingerprint(key).alias("fingerprint")), df.count(), "fingerprint"
    )
    duplicates = fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    return _Sieve.of(materialize(duplicates.drop("count"))).flag(df, key, flag_col)


def _fingerprint(key: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.col(key).cast("string")), 64 - _FINGERPRINT_BITS
    )


def _word(fingerprint: Column, num_words: int) -> Column:
    return F.shiftright(fingerprint, _WORD_CHOICE) % num_words


def _bits(fingerprint: Column) -> Column:
    positions = (
        F.shiftright(fingerprint, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_CHOICES
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
