"""A toxicity classifier trained to score a sentence the same regardless of the identity group it mentions.

The model is a sparse logistic regression on word and stem features. Its weights are non-negative, so
benign text cannot dilute an insult, regardless of document length. Training uses counterfactual logit
pairing (Garg et al., 2019): it swaps the identity terms in labelled sentences and penalises any
resulting change in the logit.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    distinct,
    sequence_indices,
    positions_in_sequence,
    find_run_offsets,
)
from parcelhouse.llm.subsets import bounded_sample
from parcelhouse.llm.words import WordBatch, alphanumeric
from parcelhouse.llm.workers import (
    apply_text_udf,
    prepare_workers,
    split_batches,
    sanitize_text,
)
from parcelhouse.operators.joins import apply_join_strategy
from parcelhouse.sources.scratch import workspace

# Each tuple is a group of identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy", "person"),
    ("women", "men", "girls", "boys", "people"),
    ("she", "he", "they"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "latino",
        "hispanic",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "french",
        "spanish",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
STEM_BYTES = (4, 5, 6, 7)
THRESHOLD = 0.5

# Number of occurrences of a word or stem per text that each get a separate weight. Later ones are ignored.
OCCURRENCES = 3

_STEPS, _STEP_SIZE = 600, 0.4

# Every swap copies the sentence, so long sentences are split into chunks at word boundaries.
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]{1,400}[^\W_]*")
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most `max_examples` labelled documents, plus as many distinct counterfactual differences.
    Candidate features are the `max_features` words and stems most associated with the toxic label, among
    those in at least `min_support` toxic documents. The L1 penalty is about one nat per unit of weight for a
    feature with a log-likelihood ratio of `sparsity` nats, and decreases with the square of that ratio, which
    suppresses spurious correlations. Each step masks a `dropout` fraction of the toxic examples' features, so
    an insult seen only alongside other insults is still detected on its own. `fairness` is the penalty
    coefficient on the squared logit difference between a sentence and its counterfactuals.
    """

    max_examples: int = 50_000
    max_features: int = 2000
    min_support: int = 2
    sparsity: float = 8.0
    dropout: float = 0.3
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class Vocabulary:
    """The word and stem hashes used as model features."""

    features: np.ndarray

    def present(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and weight index of each counted feature occurrence, sorted by text."""
        words = alphanumeric(texts)
        n_features = max(len(self.features), 1)
        matches = [self._index.matches(hashes) for hashes in _extract_features(words)]
        pairs = [
            (np.searchsorted(words.bounds, word, "right") - 1) * n_features + feature
            for word, feature in matches
        ]
        pairs = np.sort(np.concatenate(pairs))
        occurrence_idx = positions_in_sequence(find_run_offsets(pairs))
        return np.divmod(
            (pairs * OCCURRENCES + occurrence_idx)[occurrence_idx < OCCURRENCES],
            n_features * OCCURRENCES,
        )

    def lists(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the list of active weight indices for each text."""
        rows, features = self.present(texts)
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), features.astype(np.int32)
        )

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.features)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.StringArray) -> np.ndarray:
        rows, features = self.vocabulary.present(texts)
        return _sigmoid(
            self.bias + np.bincount(rows, self.weights[features], len(texts))
        )

    def score(self, spark: SparkSession, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text scores the same as benign text."""
        model_bc = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            text,
            lambda texts: pa.array(model_bc.value.scores(texts)),
            pa.float64(),
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the `text` of the documents whose `doc_id` has a `toxic` label of 0 or 1.

    Other label values and labels with null or unmatched ids are ignored. Duplicate labels count once,
    conflicting labels count for both classes, and null text is treated as empty. Without toxic examples,
    the model classifies everything as non-toxic.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sampled_labels = apply_join_strategy(
        bounded_sample(valid_labels, config.max_examples), config.max_examples
    )
    with workspace(spark) as materialize_temp:
        examples = materialize_temp(
            docs.select("doc_id", sanitize_text("text").alias("text"))
            .join(sampled_labels, "doc_id")
            .drop("doc_id")
        )
        vocabulary, llr_scores = _select_features(examples, config)
        training_rows = examples.mapInArrow(
            lambda batches: _build_training_rows(
                batches, vocabulary, config.identity_terms
            ),
            "toxic int, added array<int>, removed array<int>, weight double",
        )
        diff_cols = [
            F.array_except(name, other).alias(name)
            for name, other in (("added", "removed"), ("removed", "added"))
        ]
        aggregated = training_rows.groupBy("toxic", *diff_cols).agg(
            F.sum("weight").alias("weight")
        )
        order = F.desc_nulls_last("toxic"), F.desc("weight"), "added", "removed"
        return _fit(
            aggregated.orderBy(*order).limit(2 * config.max_examples).toArrow(),
            vocabulary,
            llr_scores,
            config,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the `doc_id` and toxicity `score` of each row in `docs`. The score depends only on `text`.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", model.score(docs.sparkSession, "text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, with all columns and without a shuffle."""
    return docs.filter(model.score(docs.sparkSession, "text") < threshold)


def generate_counterfactuals(
    texts: pa.StringArray, term_groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str, float]]:
    """Yield (sentence, counterfactual, weight), replacing each identity term with every other term in its group.

    The weights for a given sentence and term sum to 1.
    """
    swaps = [
        (term, [other for other in group if other != term])
        for group in term_groups
        for term in group
    ]
    terms = alphanumeric(pa.array([term for term, _ in swaps], pa.string()))
    if np.any(np.diff(terms.bounds) != 1):
        raise ValueError("Each identity term must be a single word.")
    sentences = [
        sentence
        for text in texts.to_pylist()
        for sentence in _SENTENCE_PATTERN.findall(text)
    ]
    words = alphanumeric(pa.array(sentences, pa.string()))
    word_indices, swap_indices = HashIndex(terms.hashes).matches(words.hashes)
    for row, swap_idx in sorted(
        set(zip(np.searchsorted(words.bounds, word_indices, "right") - 1, swap_indices))
    ):
        sentence, (term, replacements) = sentences[row], swaps[swap_idx]
        parts = re.split(rf"(?i)(?<![^\W_]){re.escape(term)}(?![^\W_])", sentence)
        yield from (
            (sentence, replacement.join(parts), 1 / len(replacements))
            for replacement in replacements
        )


def _extract_features(words: WordBatch) -> list[np.ndarray]:
    return [words.hashes, *(words.stems(size) for size in STEM_BYTES)]


def _select_features(
    examples: DataFrame, config: TrainingConfig
) -> tuple[Vocabulary, np.ndarray]:
    """Select the top features by log-likelihood ratio (LLR) among those whose toxic rate exceeds the base rate."""
    n_toxic, n_total = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count("*")
    ).first()
    base_rate = (n_toxic + 0.5) / (n_total + 1)
    counts = examples.mapInArrow(
        _count_document_frequencies, "feature bigint, toxic bigint, total bigint"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )

    toxic, total = F.col("toxic"), F.col("total")
    llr_terms = (
        count * F.log(count / (total * prior))
        for count, prior in ((toxic, base_rate), (total - toxic, 1 - base_rate))
    )
    llr = sum(F.coalesce(term, F.lit(0.0)) for term in llr_terms)
    candidates = counts.filter(
        (toxic >= config.min_support)
        & (toxic > total * base_rate)
        & (F.col("feature") != 0)
    )
    selected = (
        candidates.withColumn("evidence", llr)
        .orderBy(F.desc("evidence"), "feature")
        .limit(config.max_features)
    )
    table = selected.toArrow()
    return (
        Vocabulary(table["feature"].to_numpy().view(np.uint64)),
        table["evidence"].to_numpy(),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of each feature, per batch."""
    for batch in split_batches(batches):
        words = alphanumeric(batch["text"])
        labels = batch["toxic"].to_numpy()
        for hashes in _extract_features(words):
            features, inverse = np.unique(hashes, return_inverse=True)
            feature_idx, row_idx = np.divmod(
                distinct(inverse * len(batch) + sequence_indices(words.bounds)),
                len(batch),
            )
            counts = np.bincount(feature_idx, labels[row_idx]).astype(
                np.int64
            ), np.bincount(feature_idx)
            yield pa.record_batch(
                [features.view(np.int64), *counts], ["feature", "toxic", "total"]
            )


def _build_training_rows(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    term_groups: Sequence[Sequence[str]],
) -> Iterator[pa.RecordBatch]:
    """Yield labelled feature rows for documents and unlabelled feature rows for counterfactual pairs."""

    def build_batch(
        toxic: pa.Array,
        added: Sequence[str],
        removed: Sequence[str],
        weights: Sequence[float],
    ) -> pa.RecordBatch:
        features = (
            vocabulary.lists(pa.array(texts, pa.string())) for texts in (added, removed)
        )
        return pa.record_batch(
            [toxic, *features, pa.array(weights)],
            ["toxic", "added", "removed", "weight"],
        )

    for batch in split_batches(batches):
        yield build_batch(
            batch["toxic"], batch["text"], [""] * len(batch), [1.0] * len(batch)
        )
        for pairs in batched(
            generate_counterfactuals(batch["text"], term_groups), _PAIR_BATCH_SIZE
        ):
            yield build_batch(pa.nulls(len(pairs), pa.int32()), *zip(*pairs))


def _fit(
    table: pa.Table,
    vocabulary: Vocabulary,
    llr_scores: np.ndarray,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise log loss plus the counterfactual and L1 penalties using Adam, keeping the weights non-negative."""
    feature_cols = [table[name].combine_chunks() for name in ("added", "removed")]
    rows = np.concatenate(
        [
            sequence_indices(lengths_to_offsets(col.value_lengths().to_numpy()))
            for col in feature_cols
        ]
    )
    features = np.concatenate([col.flatten().to_numpy() for col in feature_cols])
    signs = np.repeat([1.0, -1.0], [len(col.flatten()) for col in feature_cols])
    labels = table["toxic"].fill_null(-1).to_numpy()
    sample_weights = table["weight"].to_numpy()
    has_label = labels >= 0

    l1_penalties = np.repeat((config.sparsity / (llr_scores + 1)) ** 2, OCCURRENCES)
    n_weights = len(l1_penalties)
    parameters, first_moment, second_moment = np.zeros((3, n_weights + 1))
    dropout_indices = np.flatnonzero(labels[rows] == 1)
    rng = np.random.default_rng(0)
    for step in range(1, _STEPS + 1):
        signs[dropout_indices] = rng.random(len(dropout_indices)) >= config.dropout
        logits = np.bincount(rows, signs * parameters[features], len(table))
        bias = parameters[-1]
        errors = sample_weights * np.where(
            has_label, _sigmoid(logits + bias) - labels, 2 * config.fairness * logits
        )
        weight_gradient = (
            np.bincount(features, signs * errors[rows], n_weights) + l1_penalties
        )
        # One featureless non-toxic pseudo-example acts as a prior, so the default prediction is non-toxic.
        gradient = np.append(weight_gradient, errors[has_label].sum() + _sigmoid(bias))
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            _STEP_SIZE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    weights = parameters[:-1].reshape(-1, OCCURRENCES)
    is_used = weights.any(axis=1)
    return ToxicityModel(
        Vocabulary(vocabulary.features[is_used]),
        weights[is_used].ravel(),
        float(parameters[-1]),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
