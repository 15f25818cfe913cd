"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets to one representative.
2. Compare the signatures of representatives that share a join key from `MinHashConfig.keys`. This finds
   every pair within the maximum Hamming distance. Their connected components are the candidate clusters.
3. Shuffle only the candidates' texts to their clusters and verify matches by exact Jaccard similarity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import lengths_to_offsets
from parcelhouse.llm.linking import find_similarity_components
from parcelhouse.llm.minhash import SKETCH_TYPE, MinHashConfig, compute_shingle_sets
from parcelhouse.llm.workers import apply_text_udf, sanitize_text
from parcelhouse.operators.joins import (
    apply_join_strategy,
    look_up,
    prepare_for_skew_join,
)
from parcelhouse.sources.scratch import Materializer, materialize, workspace

MAX_MISS_RATE = 0.001

# Per-row overhead added to the text size, so that blocks of short texts also have a bounded row count.
_ROW_BYTES = 2048

# Each signature yields over a hundred keys. A task can aggregate the keys of this many signatures without spilling.
_SIGNATURES_PER_TASK = 8192

# Small enough for a batch's shingles to stay in the CPU cache while each hash function is applied.
_SKETCH_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent` / 100. A task compares about `block_bytes` of documents with each other.
    """

    shingle_words: int = 5
    percent: int = 80
    signatures: MinHashConfig = MinHashConfig()
    block_bytes: int = 2 * 2**20

    def __post_init__(self):
        if self.signatures.miss_rate(self.percent / 100) > MAX_MISS_RATE:
            raise ValueError(
                "These signatures would miss links at this threshold. Allow more errors per chunk."
            )

    def sketch(self, texts: pa.StringArray) -> pa.StructArray:
        return self.signatures.sketch(compute_shingle_sets(texts, self.shingle_words))

    def by_signature(
        self, signatures: pa.ListArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        symbols = (
            signatures.flatten().to_numpy().view(np.uint8).reshape(len(signatures), -1)
        )
        max_distance = self.signatures.max_distance
        return (
            lambda row, candidates: (symbols[candidates] != symbols[row]).sum(
                axis=1, dtype=np.uint16
            )
            <= max_distance
        )

    def by_full_set(
        self, texts: pa.StringArray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            in_row = np.zeros(len(vocabulary), bool)
            in_row[encoded_sets[row]] = True
            cumulative_matches = lengths_to_offsets(
                in_row[
                    np.concatenate(
                        [encoded_sets[candidate] for candidate in candidates]
                    )
                ]
            )
            overlap = np.diff(cumulative_matches[lengths_to_offsets(sizes[candidates])])
            return (overlap > 0) & (
                100 * overlap
                >= self.percent * (sizes[row] + sizes[candidates] - overlap)
            )

        return is_similar


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of `docs` to a connected component of near-duplicates.

    Returns the integer `doc_id`, the shingle count of its `text` (`n_shingles`), the minimum id in its
    component (`component_id`), and whether that id is its own (`kept`).

    Text is tokenized on ASCII whitespace, with A to Z lower-cased. Every match is verified on the full
    shingle sets. The false negative rate at exactly the threshold is `MinHashConfig.miss_rate` (3 in 10,000
    by default), and is far lower for more similar pairs.

    Null or blank texts never match. Neither do rows with a null id, which get a null component and are kept.
    Duplicate rows are all returned. A shingle set is identified by its minimum document id, so different sets
    with the same minimum id are treated as connected. Other columns are ignored, and empty input produces
    empty output.
    """
    return _label_near_duplicates(docs, config).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs` to the document that `near_duplicates` keeps per component, preserving all columns.

    Rows that share an id are evaluated by their own text, and rows with the same id and text are reduced to
    one. Rows with a null id or no words never match and are all kept.
    """
    labels = _label_near_duplicates(docs, config).filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    duplicates = materialize(
        labels.groupBy("doc_id", "text_hash", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    n_duplicates, n_kept_duplicates = duplicates.agg(
        F.count("*"), F.count_if("kept")
    ).first()

    def join_docs(doc_keys: DataFrame, n_keys: int, how: str) -> DataFrame:
        join_condition = (docs["doc_id"] == doc_keys["doc_id"]) & (
            F.xxhash64(docs["text"]) == doc_keys["text_hash"]
        )
        return docs.join(apply_join_strategy(doc_keys, n_keys), join_condition, how)

    unique_docs = join_docs(duplicates, n_duplicates, "left_anti")
    if not n_kept_duplicates:
        return unique_docs
    return unique_docs.union(
        join_docs(
            duplicates.filter("kept"), n_kept_duplicates, "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _label_near_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize the `near_duplicates` result, with a `text_hash` to distinguish rows that share an id."""
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        "text",
        F.xxhash64("text").alias("text_hash"),
    )
    with workspace(spark) as materialize_temp:
        sketch = apply_text_udf(
            spark, "text", config.sketch, SKETCH_TYPE, _SKETCH_BATCH_BYTES
        )
        sketches = materialize_temp(
            texts.withColumn("sketch", sketch).select("id", "text_hash", "sketch.*")
        )
        valid_sketches = sketches.filter(
            F.col("id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representatives = materialize_temp(
            valid_sketches.groupBy("digest").agg(
                F.min("id").alias("id"), F.first("signature").alias("signature")
            )
        )

        clusters = _cluster_by_signature(representatives, config, materialize_temp)
        candidates = texts.join(
            apply_join_strategy(clusters.toDF("id", "group"), clusters.count()), "id"
        )
        candidates = candidates.select(
            "group", "id", sanitize_text("text").alias("payload")
        )
        candidates = materialize_temp(
            candidates.withColumn("weight", F.octet_length("payload") + _ROW_BYTES)
        )
        components = find_similarity_components(
            candidates, config.by_full_set, config.block_bytes, materialize_temp
        )

        components_by_digest = look_up(representatives, components, "id").select(
            "digest", F.coalesce("component", "id").alias("component")
        )
        component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
        return materialize(
            look_up(sketches, components_by_digest, "digest").select(
                F.col("id").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("id")).alias("kept"),
                "text_hash",
            )
        )


def _cluster_by_signature(
    representatives: DataFrame, config: SimilarityConfig, materialize_temp: Materializer
) -> DataFrame:
    """Find connected components of representatives whose signatures are within the maximum Hamming distance.

    Similar signatures share most of their join keys, so keys with the same minimum id are merged into one
    group. Each signature is then shuffled once per group instead of once per key.
    """
    n_partitions = max(math.ceil(representatives.count() / _SIGNATURES_PER_TASK), 1)
    keys = config.signatures.keys(
        representatives.select("id", "signature").repartition(n_partitions)
    )
    key_stats = keys.groupBy("key").agg(
        F.min("id").alias("group"), F.count("*").alias("holders")
    )
    shared_keys = prepare_for_skew_join(
        key_stats.filter(F.col("holders") > 1).drop("holders")
    )
    memberships = (
        keys.join(shared_keys.hint("shuffle_hash"), "key")
        .select("group", "id")
        .distinct()
    )
    members = memberships.join(
        representatives.select("id", F.col("signature").alias("payload")), "id"
    )
    members = materialize_temp(members.withColumn("weight", F.lit(_ROW_BYTES)))
    return find_similarity_components(
        members, config.by_signature, config.block_bytes, materialize_temp
    )
