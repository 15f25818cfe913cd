"""Token counting with a cache keyed by content digest and tokenizer version."""

import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property
from importlib import metadata
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelhouse.llm.arrays import lengths_to_offsets
from parcelhouse.llm.subsets import filter_by_flag
from parcelhouse.llm.workers import (
    unflatten_bytes,
    flatten_bytes,
    apply_text_udf,
    sanitize_text,
)
from parcelhouse.operators.joins import look_up
from parcelhouse.sources.files import Folder
from parcelhouse.sources.scratch import materialize, workspace

# Number of words whose token counts each worker caches in memory (about 70 MB).
WORD_CACHE_SIZE = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_ENCODER_BATCH_SIZE = 1000


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class TokenCounter:
    """Counts tokens using sentencepiece for `.model` files and tokenizers for all other files.

    Special tokens, truncation and padding are disabled.
    """

    def __init__(self, path: Path | str):
        self._definition = Path(path).read_bytes()
        self._library = (
            "sentencepiece" if Path(path).suffix == ".model" else "tokenizers"
        )
        self._known: dict[str, int] = {}

    @property
    def version(self) -> str:
        """A digest of everything that affects token counts: the tokenizer file, library name and library version."""
        release = f"{self._library} {metadata.version(self._library)}\n"
        return hashlib.sha256(release.encode() + self._definition).hexdigest()

    def count(self, texts: pa.StringArray) -> pa.Array:
        counts = (
            self._count_by_words(texts)
            if self._stops_at_spaces
            else self._encoded_lengths(texts.to_pylist())
        )
        return pa.array(counts, pa.int64())

    def _count_by_words(self, texts: pa.StringArray) -> np.ndarray:
        """Encode each distinct word once, including its leading space, and sum the token counts per text."""
        data, offsets = flatten_bytes(texts)
        # Visible ASCII characters and two-byte characters from U+00C0 onward are never whitespace.
        can_end_word = (data > 0x20) & (data < 0x7F)
        can_end_word[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_end_word[:-1] & (data[1:] == 0x20)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = unflatten_bytes(data, word_offsets, pa.string()).dictionary_encode()
        counts = self._word_counts(words.dictionary.to_numpy(zero_copy_only=False))
        return np.diff(
            lengths_to_offsets(counts[words.indices.to_numpy()])[
                np.searchsorted(word_offsets, offsets)
            ]
        )

    def _word_counts(self, words: np.ndarray) -> np.ndarray:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        counts = np.array([self._known.get(word, -1) for word in words], np.int64)
        uncached_words = words[counts < 0].tolist()
        counts[counts < 0] = lengths = self._encoded_lengths(uncached_words)
        self._known.update(
            entry
            for entry in zip(uncached_words, lengths)
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return counts

    def _encoded_lengths(self, texts: list[str]) -> list[int]:
        return [
            len(tokens)
            for batch in batched(texts, _ENCODER_BATCH_SIZE)
            for tokens in self._encode(list(batch))
        ]

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        """The batch encoder, single-threaded because Spark already runs one task per core."""
        if self._library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self._definition)
            return lambda texts: processor.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )

    @cached_property
    def _stops_at_spaces(self) -> bool:
        """Whether tokens never span a word and the following space, as with the ByteLevel pre-tokenizer regex."""
        if self._library != "tokenizers":
            return False
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
            and not any(
                " " in token["content"] or token["rstrip"]
                for token in config.get("added_tokens", [])
            )
        )


class TokenCountCache:
    """An append-only Parquet cache of `digest` and `n_tokens` for one tokenizer version.

    Each entry is valid independently, so interrupted or concurrent appends leave the cache usable.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, version: str):
        self._spark = spark
        self._path = f"{cache_dir}/tokenizer={version}"

    def read(self) -> DataFrame:
        schema = "digest binary, n_tokens bigint"
        if not Folder(self._spark, self._path).exists():
            return self._spark.createDataFrame(
                pa.table({"digest": [], "n_tokens": []}), schema
            )
        return self._spark.read.schema(schema).parquet(self._path)

    def append(self, counts: DataFrame) -> None:
        counts.select("digest", "n_tokens").write.mode("append").parquet(self._path)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: Path | str,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return the `doc_id` of each row in `docs`, with the `n_bytes` and `n_tokens` of its normalised `text`.

    Each distinct uncached text is encoded once and appended to the cache. Only digests are shuffled
    to find cache misses, and texts without duplicates are encoded in the task that reads them.

    Null text is treated as empty. This is the only default normalisation, since any other would change
    the counts; use `normalise` to add more. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    counter = TokenCounter(tokenizer_file)
    cache = TokenCountCache(spark, cache_dir, counter.version)
    counter_bc = spark.sparkContext.broadcast(counter)
    contents = docs.select(
        "doc_id", sanitize_text(normalise(F.col("text"))).alias("text")
    )
    contents = contents.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = materialize(
        contents.select(
            "doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "digest"
        )
    )

    with workspace(spark) as materialize_temp:
        digest_counts = digests.groupBy("digest").agg(F.count("*").alias("copies"))
        digest_stats = materialize_temp(
            digest_counts.join(_deduplicate_by_digest(cache.read()), "digest", "left")
        )
        is_miss = F.col("n_tokens").isNull()
        if not digest_stats.filter(is_miss).isEmpty():
            texts = contents.select("digest", "text")
            unique = filter_by_flag(
                texts, digest_stats, "digest", is_miss & (F.col("copies") == 1)
            )
            deduplicated = filter_by_flag(
                texts, digest_stats, "digest", is_miss & (F.col("copies") > 1)
            ).dropDuplicates(["digest"])
            n_tokens = apply_text_udf(
                spark, "text", lambda batch: counter_bc.value.count(batch), pa.int64()
            )
            cache.append(
                unique.unionByName(deduplicated).withColumn("n_tokens", n_tokens)
            )
    return look_up(digests, _deduplicate_by_digest(cache.read()), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _deduplicate_by_digest(entries: DataFrame) -> DataFrame:
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
