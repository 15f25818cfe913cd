"""Join-based document scoring with a stupid-backoff n-gram model (Brants et al., 2007).

For each n-gram order, documents are exploded into n-grams and shuffled by hash. Each hash partition aggregates
its slice of the count table and joins it to the incoming n-grams. The counts are then joined back to their
documents, converted to scores and summed. No task needs to load the whole model.

Documents are processed in blocks. The distinct n-grams of each (block, partition) pair are packed into a single
row (a cell) at 8 bytes each, so even the most frequent word costs one entry per block. If there are too many
blocks for one task, they are salted into bundles and the counts are pre-aggregated per bundle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    find_run_offsets,
)
from parcelhouse.llm.words import alphanumeric, ngram_hashes
from parcelhouse.llm.workers import (
    unflatten_bytes,
    flatten_bytes,
    prepare_workers,
    split_batches,
    sanitize_text,
)
from parcelhouse.operators.joins import union_by_name
from parcelhouse.session import settings
from parcelhouse.sources.scratch import Materializer, materialize, workspace

_CELL_SCHEMA = (
    "block bigint, is_scored boolean, partition bigint, ngrams binary, counts binary"
)
_COUNTS_SCHEMA = "block bigint, partition bigint, counts binary"

# Clean up each order's shuffle files before the next order starts, so disk usage does not grow with the order.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BackoffConfig:
    """Model and partitioning settings for stupid-backoff scoring.

    N-grams have up to `order` words, and each backoff to a shorter n-gram multiplies the score by `factor`.

    A block holds about `block_bytes` of text, and a hash partition at most about `partition_ngrams` entries.
    A bundle holds about `bundle_blocks` blocks, which limits the skew caused by very frequent n-grams.
    """

    order: int = 3
    factor: float = 0.4
    block_bytes: int = 4 * 2**20
    partition_ngrams: int = 500_000
    bundle_blocks: int = 100_000


@dataclass(frozen=True)
class _CorpusTotals:
    """The number of words in the reference corpus, and the number of its documents with at least one word."""

    words: int
    documents: int

    @property
    def count_type(self) -> np.dtype:
        """The smallest dtype that can hold any n-gram count."""
        return np.min_scalar_type(self.words)


def compute_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    model: BackoffConfig = BackoffConfig(),
) -> DataFrame:
    """Score each row of `docs` with a stupid-backoff n-gram model.

    Returns the integer `doc_id`, `n_words`, `n_unknown` (out-of-vocabulary words), `log10_score` (the sum of
    the per-word log scores) and the corresponding `perplexity`.

    Counts include every n-gram in the `text` column of `corpus`. If no corpus is given, they come from `docs`
    and scoring is leave-one-out, so a row cannot inflate its own score. Words are lowercased alphanumeric
    runs, left-padded with start markers to fill the context. An unknown word backs off one more step, to the
    relative frequency of a word seen once.

    Text that is null or has no words gets a score of 0 and a null perplexity. Duplicate rows are each counted
    and returned, null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sources = [_encode_blocks(docs, model, is_scored=True, is_counted=corpus is None)]
    if corpus is not None:
        sources.append(
            _encode_blocks(
                corpus.withColumn("doc_id", F.lit(None)),
                model,
                is_scored=False,
                is_counted=True,
            )
        )

    with workspace(spark) as materializer, settings(spark, _SHUFFLE_CLEANUP_CONF):
        blocks = materializer(
            union_by_name(sources).withColumn("block", F.monotonically_increasing_id())
        )
        corpus_aggs = (
            F.sum(F.when(F.col("is_counted"), F.col(name)))
            for name in ("n_words", "n_documents")
        )
        total_words, *corpus_sums = (
            value or 0 for value in blocks.agg(F.sum("n_words"), *corpus_aggs).first()
        )
        totals = _CorpusTotals(*corpus_sums)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(
            math.ceil(total_words / model.partition_ngrams), shuffle_partitions
        )
        n_bundles = math.ceil(blocks.count() / model.bundle_blocks)
        counts = union_by_name(
            materializer(
                _lookup_corpus_counts(
                    _partition_ngrams(blocks, order, n_partitions),
                    n_bundles,
                    totals,
                    materializer,
                )
            ).withColumn("order", F.lit(order))
            for order in range(model.order, 0, -1)
        )

        cogrouped = (
            blocks.filter("is_scored").groupBy("block").cogroup(counts.groupBy("block"))
        )
        scores = cogrouped.applyInArrow(
            lambda block, block_counts: _score_block(
                block.to_batches()[0], block_counts, model, totals
            ),
            "doc_id bigint, n_words bigint, n_unknown bigint, log10_score double",
        )
        return materialize(
            scores.withColumn(
                "perplexity", F.pow(F.lit(10), -F.try_divide("log10_score", "n_words"))
            )
        )


def _encode_blocks(
    docs: DataFrame, model: BackoffConfig, is_scored: bool, is_counted: bool
) -> DataFrame:
    """Dictionary-encode each block of documents as one row: a vocabulary of word hashes and compressed indices."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, model.block_bytes):
            words = alphanumeric(batch["text"])
            encoded = pa.array(words.hashes).dictionary_encode()
            lengths = np.diff(words.bounds)
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [lengths],
                    "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                    "words": [
                        pa.compress(encoded.indices.to_numpy(), "zstd", asbytes=True)
                    ],
                    "n_words": [len(encoded)],
                    "n_documents": [np.count_nonzero(lengths)],
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    schema = (
        "doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, words binary"
    )
    blocks = texts.mapInArrow(
        encode_batches, f"{schema}, n_words bigint, n_documents bigint"
    )
    return blocks.withColumns(
        {"is_scored": F.lit(is_scored), "is_counted": F.lit(is_counted)}
    )


def _decode_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode a single-row batch from `_encode_blocks` into word hashes and document offsets."""
    offsets = lengths_to_offsets(block["lengths"].flatten().to_numpy())
    vocab_indices = np.frombuffer(
        pa.decompress(block["words"][0].as_buffer(), 4 * offsets[-1], "zstd"), np.int32
    )
    return (
        np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)[vocab_indices],
        offsets,
    )


def _partition_ngrams(blocks: DataFrame, order: int, n_partitions: int) -> DataFrame:
    """Return one cell per block and hash `partition`, with distinct `ngrams` sorted by hash and block-local `counts`."""
    partition_width = np.uint64((2**64 - 1) // n_partitions)

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams = np.sort(ngram_hashes(*_decode_block(block), order))
            run_offsets = find_run_offsets(ngrams)
            ngrams = ngrams[run_offsets[:-1]]
            counts = (
                np.diff(run_offsets).astype(np.uint32) * block["is_counted"][0].as_py()
            )
            cell_offsets = find_run_offsets(
                partition_ids := (ngrams // partition_width).view(np.int64)
            )
            metadata = {
                name: pa.repeat(block[name][0], len(cell_offsets) - 1)
                for name in ("block", "is_scored")
            }
            packed = {
                "ngrams": unflatten_bytes(ngrams, cell_offsets),
                "counts": unflatten_bytes(counts, cell_offsets),
            }
            yield pa.record_batch(
                metadata | {"partition": partition_ids[cell_offsets[:-1]]} | packed
            )

    return blocks.mapInArrow(explode_blocks, _CELL_SCHEMA)


def _lookup_corpus_counts(
    cells: DataFrame, n_bundles: int, totals: _CorpusTotals, materializer: Materializer
) -> DataFrame:
    """Look up the corpus-wide `counts` for the n-grams in each cell of a scored block."""

    def join_counts(group: pa.Table) -> pa.Table:
        return _attach_counts(group, *_build_count_table(group, totals)[1:])

    def aggregate_bundle(bundle: pa.Table) -> pa.Table:
        ngrams, counts, _ = _build_count_table(bundle, totals)
        sort_indices = np.argsort(ngrams)
        metadata = {
            "block": bundle["bundle"][:1],
            "is_scored": [True],
            "partition": bundle["partition"][:1],
        }
        return pa.table(
            metadata
            | {
                "ngrams": [ngrams[sort_indices].tobytes()],
                "counts": [counts[sort_indices].tobytes()],
            }
        )

    def join_bundle_counts(bundle: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        ngrams, counts, ngram_indices = _build_count_table(bundle, totals)
        counts[np.argsort(ngrams)] = np.frombuffer(
            corpus_counts["counts"][0].as_py(), totals.count_type
        )
        return _attach_counts(bundle, counts, ngram_indices)

    if n_bundles <= 1:
        return cells.groupBy("partition").applyInArrow(join_counts, _COUNTS_SCHEMA)
    salted = cells.withColumn(
        "bundle", F.pmod(F.xxhash64("block"), F.lit(n_bundles))
    ).groupBy("partition", "bundle")
    bundle_counts = materializer(
        _lookup_corpus_counts(
            salted.applyInArrow(aggregate_bundle, _CELL_SCHEMA), 1, totals, materializer
        )
    )
    return salted.cogroup(bundle_counts.groupBy("partition", "block")).applyInArrow(
        join_bundle_counts, _COUNTS_SCHEMA
    )


def _build_count_table(
    cells: pa.Table, totals: _CorpusTotals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams in `cells`, their summed counts, and each cell entry's index into those arrays."""
    ngrams, counts = (
        flatten_bytes(cells[name].combine_chunks())[0] for name in ("ngrams", "counts")
    )
    encoded = pa.array(ngrams.view(np.uint64)).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy()
    sums = np.bincount(
        ngram_indices, counts.view(f"u{len(counts) // len(ngram_indices)}")
    )
    return encoded.dictionary.to_numpy(), sums.astype(totals.count_type), ngram_indices


def _attach_counts(
    cells: pa.Table, counts: np.ndarray, ngram_indices: np.ndarray
) -> pa.Table:
    """Return the cells of scored blocks with the count of each of their n-grams."""
    packed = unflatten_bytes(
        counts[ngram_indices],
        lengths_to_offsets(pc.binary_length(cells["ngrams"]).to_numpy() // 8),
    )
    return (
        cells.select(["block", "partition"])
        .append_column("counts", packed)
        .filter(cells["is_scored"])
    )


def _score_block(
    block: pa.RecordBatch, counts: pa.Table, model: BackoffConfig, totals: _CorpusTotals
) -> pa.Table:
    """Score the documents in a block.

    A word's score is the relative frequency of its longest known n-gram, multiplied by `factor` per backoff step.
    """
    hashes, offsets = _decode_block(block)
    lengths = np.diff(offsets)
    doc_indices = sequence_indices(offsets)
    is_counted = block["is_counted"][0].as_py()
    counts = counts.sort_by("partition")

    context_counts = np.maximum(totals.words - is_counted * lengths, 1)[doc_indices]
    scores = 1 / context_counts
    for order in range(1, model.order + 1):
        packed = counts.filter(pc.field("order") == order)["counts"].combine_chunks()
        ngram_indices = np.unique(
            ngram_hashes(hashes, offsets, order), return_inverse=True
        )[1]
        ngram_counts = (
            flatten_bytes(packed)[0]
            .view(totals.count_type)[ngram_indices]
            .astype(np.int64)
        )
        if is_counted:
            ngram_counts -= _repeats(doc_indices * len(ngram_indices) + ngram_indices)
        if order == 1:
            n_unknown = np.bincount(
                doc_indices[ngram_counts == 0], minlength=len(lengths)
            )
        scores = np.divide(
            ngram_counts,
            context_counts,
            out=model.factor * scores,
            where=ngram_counts > 0,
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[offsets[:-1][lengths > 0]] = totals.documents - is_counted

    doc_ids = block["doc_ids"].flatten()
    log_scores = np.bincount(doc_indices, np.log10(scores), len(lengths)).astype(
        np.float64
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": lengths,
            "n_unknown": n_unknown,
            "log10_score": log_scores,
        }
    )


def _repeats(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in `values`."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
