"""Detect benchmark contamination in training documents, including edited and partial copies.

Rare n-grams from the benchmark items serve as seeds. When a document contains a seed, the surrounding passage
is aligned with the item at word level (Smith and Waterman, 1981), and the alignment score determines whether
it is a leak. Clauses reordered by paraphrasing are aligned separately and their scores are summed.

Seeds are matched against documents with a map-side join, so document text is never shuffled. The benchmark is
broadcast one shard at a time to bound the broadcast size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
)
from parcelhouse.llm.words import WordBatch, alphanumeric
from parcelhouse.llm.workers import (
    apply_text_udf,
    prepare_workers,
    split_batches,
    sanitize_text,
)
from parcelhouse.operators.joins import (
    apply_join_strategy,
    prepare_for_skew_join,
    union_by_name,
)
from parcelhouse.sources.scratch import materialize

# Alignment scoring: the reward for a matching word, and the penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1

_LEAK_TYPE = pa.struct(
    {
        "item_id": "int64",
        "score": "int64",
        "share": "double",
        "first_word": "int64",
        "end_word": "int64",
    }
)

# Smoothing term added to the total word count, so words do not look frequent just because the corpus is small.
_UNSEEN_WORDS = 100_000

# A shared seed produces one hit per item that contains it. Batches with more hits than this are split in half.
_HIT_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and leak detection.

    An n-gram of two to `seed_words` words is a seed if the product of its words' relative corpus frequencies
    is at most `max_chance`. The rarest full-length n-gram in every sliding window of `seed_window` n-grams is
    also a seed, so seeds cover the whole item even if it is heavily duplicated in the corpus. A seed applies
    to every item that contains it, with no limit on the number of items.

    A passage is a leak if it scores at least as high as a verbatim copy of `min_share` of the item. That
    length is clamped between `min_words` (or the full length of a shorter item) and `enough_words`. A clause
    contributes to the score if it scores at least as high as `clause_words` matching words.

    An item's template is the text it shares with more than `max_items` items across the whole benchmark,
    provided that text shared so widely makes up less than `min_share` of the item. Otherwise the shared text
    is treated as core content, as with variants of a question or questions about the same passage. If only
    template seeds match, the alignment must reach the full `min_share`, so a boilerplate instruction alone
    is not a leak.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    seed_window: int = 3
    max_items: int = 8
    min_share: float = 0.5
    min_words: int = 9
    enough_words: int = 13
    clause_words: int = 5
    shard_bytes: int = 8 * 2**20

    @property
    def seed_orders(self) -> range:
        return range(min(self.seed_words, 2), self.seed_words + 1)

    def needed_score(self, item_length: int, only_template: bool = False) -> float:
        max_required_words = item_length if only_template else self.enough_words
        return MATCH * min(
            item_length,
            max(self.min_words, min(self.min_share * item_length, max_required_words)),
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best-matching passage for each pair of document row and leaked benchmark item.

    The output columns are `doc_id`, `item_id`, the alignment `score`, its `share` of the maximum score, and
    the passage's `first_word` and exclusive `end_word`. Words are lowercased alphanumeric runs from the full
    `text`. Items are deduplicated by text, keeping the lowest integer id. Null texts and items shorter than
    `seed_words` words never match. Null ids are preserved, other columns are ignored, and the result is empty
    if either input is empty.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    items = items.groupBy("text").agg(F.min("item_id").alias("item_id"))
    n_shards = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / config.shard_bytes
        ),
        1,
    )
    items = items.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(n_shards)))
    frequent_ngrams = materialize(_find_frequent_ngrams(items, config))

    def find_shard_leaks(shard: int) -> DataFrame:
        shard_items = items.filter(F.col("shard") == shard).toArrow()
        words = alphanumeric(shard_items["text"].combine_chunks())
        counts = (
            frequent_ngrams.filter(F.array_contains("shards", shard))
            .select("ngram", "n_items")
            .toArrow()
        )
        word_freqs = _compute_word_frequencies(docs, words.hashes)
        template_masks = _templates(words, counts, config)
        index = _SeedIndex(
            shard_items["item_id"].to_pylist(),
            words,
            word_freqs,
            template_masks,
            config,
        )
        broadcast_index = spark.sparkContext.broadcast(index)
        leaks = apply_text_udf(
            spark,
            "text",
            lambda texts: broadcast_index.value.leaks(texts),
            pa.list_(_LEAK_TYPE),
        )
        shard_leaks = materialize(docs.select("doc_id", F.inline(leaks)))
        broadcast_index.unpersist()
        return shard_leaks

    return union_by_name(map(find_shard_leaks, range(n_shards)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the contamination status of each row of `docs`.

    The output columns are `doc_id`, `contaminated`, `n_leaks`, and the `item_id` and `share` of the leak with
    the highest share. Ties are broken by lowest item id. Clean documents have a null `item_id` and a share of 0.

    Rows with the same id are treated as one document, as are all rows with a null id.
    """
    top_item_id = F.min(F.struct(-F.col("share"), "item_id"))["item_id"]
    leaks = find_leaks(docs, benchmark, config).groupBy(F.col("doc_id").alias("leaker"))
    leaks = leaks.agg(
        F.count("*").alias("n_leaks"),
        top_item_id.alias("item_id"),
        F.max("share").alias("share"),
    )
    flagged = docs.select("doc_id").join(
        prepare_for_skew_join(leaks),
        F.col("doc_id").eqNullSafe(F.col("leaker")),
        "left",
    )
    flagged = flagged.fillna(0, ["n_leaks", "share"]).withColumn(
        "contaminated", F.col("n_leaks") > 0
    )
    return flagged.select("doc_id", "contaminated", "n_leaks", "item_id", "share")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, config).select("doc_id")
    return docs.join(
        apply_join_strategy(contaminated_ids, contaminated_ids.count()),
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the item and the passage.

    The scoring matrix is filled row by row. Gaps within a row reduce to a running maximum after adding a
    linear penalty offset.
    """
    gap_penalties = PENALTY * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = 0, 0, 0
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -PENALTY),
            np.maximum(row[1:] - PENALTY, 0),
        )
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if row[passage_end := int(row.argmax())] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


def align_clauses(
    item: np.ndarray, passage: np.ndarray, min_score: float
) -> tuple[int, int, int]:
    """Return the total score and passage span of the best non-overlapping alignments scoring at least `min_score`."""
    item, passage, is_unaligned = item.copy(), passage.copy(), np.ones(len(item), bool)
    total_score, start, end = 0, len(passage), 0
    while MATCH * is_unaligned.sum() >= min_score:
        score, item_end, passage_end = align(item, passage)
        if score < max(min_score, MATCH):
            break
        _, item_length, passage_length = align(
            item[:item_end][::-1], passage[:passage_end][::-1]
        )
        item_span = slice(item_end - item_length, item_end)
        passage_span = slice(passage_end - passage_length, passage_end)
        # Mask aligned words with a different sentinel on each side so they cannot match again.
        item[item_span], passage[passage_span], is_unaligned[item_span] = 0, 1, False
        total_score = total_score + score
        start = min(start, passage_span.start)
        end = max(end, passage_end)
    return total_score, start, end


class _SeedIndex:
    """The tokenized items of a benchmark shard, with an inverted index from seeds to their positions in the items."""

    def __init__(
        self,
        item_ids: list[int | None],
        words: WordBatch,
        word_freqs: np.ndarray,
        template_masks: dict[int, np.ndarray],
        config: MatchConfig,
    ):
        self._item_ids = item_ids
        self._hashes = words.hashes
        self._bounds = words.bounds
        self._matching = config
        seed_ends = {
            order: _find_seed_ends(
                words, word_freqs, template_masks[order], order, config
            )
            for order in template_masks
        }
        self._seeds = {
            order: (HashIndex(words.ngrams(order)[ends]), ends)
            for order, ends in seed_ends.items()
        }
        self._templates = template_masks

    def leaks(self, texts: pa.StringArray) -> pa.ListArray:
        words = alphanumeric(texts)
        ngrams = {order: words.ngrams(order) for order in self._seeds}
        n_hits = sum(
            index.count(ngrams[order]) for order, (index, _) in self._seeds.items()
        )
        if n_hits > _HIT_BATCH_SIZE and (mid := len(texts) // 2):
            return pa.concat_arrays([self.leaks(texts[:mid]), self.leaks(texts[mid:])])

        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for row, item, start, end, only_template in self._passages(words, ngrams):
            item_hashes, passage = (
                self._hashes[self._bounds[item] : self._bounds[item + 1]],
                words.hashes[start:end],
            )
            best_score = best_matches[row][item][1] if item in best_matches[row] else 0
            min_score = max(
                best_score + 1,
                self._matching.needed_score(len(item_hashes), only_template),
            )
            passage_vocab = set(passage.tolist())
            if (
                MATCH * sum(word in passage_vocab for word in item_hashes.tolist())
                < min_score
            ):
                continue
            score, match_start, match_end = align_clauses(
                item_hashes,
                passage,
                min(min_score, MATCH * self._matching.clause_words),
            )
            if score >= min_score:
                share = score / (MATCH * len(item_hashes))
                offset = start - words.bounds[row]
                best_matches[row][item] = (
                    self._item_ids[item],
                    score,
                    share,
                    offset + match_start,
                    offset + match_end,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(_LEAK_TYPE)
        )

    def _passages(
        self, words: WordBatch, ngrams: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, int, int, int, bool]]:
        """Return candidate passages around seed hits, merging overlaps. Each is a tuple of text index, item
        index, start, end, and whether all of its seeds belong to the item's template.
        """
        text_pos, item_pos, in_template = np.concatenate(
            [self._hits(ngrams[order], order) for order in ngrams], axis=1
        )
        row, item = (
            np.searchsorted(words.bounds, text_pos, "right") - 1,
            np.searchsorted(self._bounds, item_pos, "right") - 1,
        )
        item_length = self._bounds[item + 1] - self._bounds[item]
        expected_start = text_pos - (item_pos - self._bounds[item])
        start = np.maximum(expected_start - item_length // 2, words.bounds[row])
        end = np.minimum(
            expected_start + item_length + item_length // 2, words.bounds[row + 1]
        )

        sort_indices = np.lexsort((expected_start, row, item))
        row, item, start, end, in_template = np.stack(
            [row, item, start, end, in_template]
        )[:, sort_indices]
        is_boundary = np.ones(len(row) + 1, bool)
        is_boundary[1:-1] = (item[1:] != item[:-1]) | (start[1:] >= end[:-1])
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        only_template = np.logical_and.reduceat(in_template, np.flatnonzero(is_first))
        return zip(
            *(
                column.tolist()
                for column in (
                    row[is_first],
                    item[is_first],
                    start[is_first],
                    end[is_last],
                    only_template,
                )
            )
        )

    def _hits(
        self, ngrams: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each seed hit's end position in the texts and in the items, and whether it is a template seed."""
        index, seed_ends = self._seeds[order]
        text_pos, seed_indices = index.matches(ngrams)
        return (
            text_pos,
            seed_ends[seed_indices],
            self._templates[order][seed_ends[seed_indices]],
        )


def _find_seed_ends(
    words: WordBatch,
    word_freqs: np.ndarray,
    in_template: np.ndarray,
    order: int,
    config: MatchConfig,
) -> np.ndarray:
    """Select seeds of `order` words from the items and return the position of each seed's last word.

    Template and non-template seeds are selected separately, so a rare template cannot displace content seeds.
    """
    lengths = np.diff(words.bounds)
    item_indices = sequence_indices(words.bounds)
    is_complete = (positions_in_sequence(words.bounds) >= order - 1) & (
        lengths[item_indices] >= config.seed_words
    )
    ngram_probs = np.prod(
        [np.roll(word_freqs, shift) for shift in range(order)], axis=0
    )

    def select_seeds(is_candidate: np.ndarray) -> np.ndarray:
        probs = np.where(is_candidate, ngram_probs, math.inf)
        window_size = config.seed_window
        is_seed = probs <= config.max_chance
        if order == config.seed_words:
            windows = sliding_window_view(
                np.append(probs, [math.inf] * window_size), window_size
            )[:-1]
            is_seed[np.arange(len(probs)) + windows.argmin(axis=1)] = True
        return is_seed & is_candidate

    return np.flatnonzero(
        select_seeds(is_complete & in_template)
        | select_seeds(is_complete & ~in_template)
    )


def _find_frequent_ngrams(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each `ngram` found in more than `max_items` items, with its item count `n_items` and their `shards`."""

    def extract_ngrams(texts: pa.StringArray) -> pa.ListArray:
        words = alphanumeric(texts)
        hashes = np.stack(
            [words.ngrams(order) for order in config.seed_orders], axis=1
        ).view(np.int64)
        is_complete = (
            positions_in_sequence(words.bounds)[:, None]
            >= np.array(config.seed_orders) - 1
        )
        counts = np.bincount(
            sequence_indices(words.bounds)[is_complete.nonzero()[0]],
            minlength=len(texts),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts).astype(np.int32), hashes[is_complete]
        )

    distinct_ngrams = F.array_distinct(
        apply_text_udf(items.sparkSession, "text", extract_ngrams, pa.list_(pa.int64()))
    )
    grouped = items.select("shard", F.explode(distinct_ngrams).alias("ngram")).groupBy(
        "ngram"
    )
    item_counts = grouped.agg(
        F.count("*").alias("n_items"), F.collect_set("shard").alias("shards")
    )
    return item_counts.filter(F.col("n_items") > config.max_items)


def _templates(
    words: WordBatch, frequent_ngrams: pa.Table, config: MatchConfig
) -> dict[int, np.ndarray]:
    """Return a mask per order indicating whether the n-gram ending at each word belongs to its item's template."""
    index = HashIndex(frequent_ngrams["ngram"].to_numpy().view(np.uint64))
    n_items = frequent_ngrams["n_items"].to_numpy()
    item_counts = {
        order: np.zeros(len(words.hashes), np.int64) for order in config.seed_orders
    }
    for order, counts in item_counts.items():
        positions, ngram_indices = index.matches(words.ngrams(order))
        counts[positions] = n_items[ngram_indices]

    # Each word takes the highest item count of any n-gram covering it. An item's template threshold is the
    # highest count reached by at least `min_share` of its words.
    max_counts = np.max(
        [
            np.roll(counts, -shift)
            for order, counts in item_counts.items()
            for shift in range(order)
        ],
        axis=0,
    )
    item_indices = sequence_indices(words.bounds)
    item_lengths = np.diff(words.bounds)[item_indices]
    rank = (
        np.clip(
            np.ceil(config.min_share * item_lengths).astype(np.int64), 1, item_lengths
        )
        - 1
    )
    thresholds = max_counts[np.lexsort((-max_counts, item_indices))][
        words.bounds[item_indices] + rank
    ]
    return {order: counts > thresholds for order, counts in item_counts.items()}


def _compute_word_frequencies(docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the smoothed relative frequency in `docs` of each word in `hashes`."""
    vocabulary, vocab_indices = np.unique(hashes, return_inverse=True)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(HashIndex(vocabulary))
    vocab_size = len(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count each vocabulary entry within a partition. An extra final entry holds the total word count."""
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in split_batches(batches):
            words = alphanumeric(batch["text"]).hashes
            counts += np.append(
                np.bincount(
                    broadcast_index.value.matches(words)[1], minlength=vocab_size
                ),
                len(words),
            )
        yield pa.record_batch(
            {"entry": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_words, "entry bigint, count bigint"
    )
    count_table = (
        partial_counts.groupBy("entry").agg(F.sum("count").alias("count")).toArrow()
    )
    broadcast_index.unpersist()
    totals = np.bincount(
        count_table["entry"].to_numpy(), count_table["count"].to_numpy(), vocab_size + 1
    )
    return totals[vocab_indices] / (totals[vocab_size] + _UNSEEN_WORDS)
