"""Detect credentials in text using regex patterns and a randomness score.

Two character-level Markov models are trained on labelled samples, one for random strings and one for ordinary
identifiers. A long token is flagged as a secret if it is much more likely under the random model.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.arrays import lengths_to_offsets, positions_in_sequence
from parcelhouse.llm.workers import flatten_bytes, apply_text_udf, sanitize_text

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*PATTERNS, RANDOM_KIND]

# Token characters grouped by class. The space is the start-of-token padding symbol.
CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
CONTEXT_LENGTH = 2

_ALPHABET = "".join(CHARACTER_CLASSES)
_BYTE_TO_SYMBOL = np.array([max(_ALPHABET.find(chr(code)), 0) for code in range(256)])
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_TOKEN_PATTERN = re.compile(
    rf"(?<![{_TOKEN_CHARACTERS}])([{_TOKEN_CHARACTERS}]{{16,}})={{0,2}}"
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

# Smoothing parameters: the lower-order model's interpolation weight, and its pseudo-count as a prior.
_BACKOFF_SHARE, _PRIOR_COUNT = 0.3, 20


@dataclass(frozen=True)
class RandomnessModel:
    """Per-character log2 likelihood ratios (random over ordinary), given the previous `CONTEXT_LENGTH` characters.

    A token is classified as random if its total reaches `min_bits` and its mean reaches `min_bits_per_char`.
    """

    log_ratios: np.ndarray
    min_bits: float = 20.0
    min_bits_per_char: float = 0.8

    def bits(self, tokens: list[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each token, in bits."""
        symbols = _BYTE_TO_SYMBOL[np.frombuffer("".join(tokens).encode(), np.uint8)]
        offsets = lengths_to_offsets(
            np.array([len(token) for token in tokens], np.int64)
        )
        positions = positions_in_sequence(offsets)
        ngrams = tuple(
            np.where(positions >= lag, np.roll(symbols, lag), 0)
            for lag in range(CONTEXT_LENGTH, -1, -1)
        )
        return np.add.reduceat(self.log_ratios[ngrams], offsets[:-1])

    def is_random(self, tokens: list[str]) -> np.ndarray:
        thresholds = [
            max(self.min_bits, self.min_bits_per_char * len(token)) for token in tokens
        ]
        return self.bits(tokens) >= np.array(thresholds)

    def spans(
        self, texts: pa.StringArray, whole_matches: bool = False
    ) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as `(kind, start, end)` spans, sorted by start and then in `SECRET_KINDS` order."""
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for kind, (pattern, min_length) in PATTERNS.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, strings[row], re.ASCII):
                    if len(match[match.re.groups]) >= min_length:
                        spans_by_row[row].append(
                            (kind, *match.span(0 if whole_matches else match.re.groups))
                        )
        tokens = [
            (row, match)
            for row, text in enumerate(strings)
            for match in _TOKEN_PATTERN.finditer(text)
        ]
        for index in np.flatnonzero(self.is_random([match[1] for _, match in tokens])):
            row, match = tokens[index]
            spans_by_row[row].append((RANDOM_KIND, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on `sample` strings with `is_random` labels.

    Rows containing nulls and characters outside the token alphabet are dropped. The size of the table collected
    to the driver is bounded by the alphabet, regardless of the number of samples. With no samples, the model
    classifies nothing as random.
    """
    characters = F.regexp_replace("sample", f"[^{_TOKEN_CHARACTERS}]", "")
    padded = samples.select(
        "is_random", F.concat(F.lit(" " * CONTEXT_LENGTH), characters).alias("padded")
    ).dropna()
    ngram = F.explode(
        F.regexp_extract_all("padded", F.lit(f"(?=(.{{{CONTEXT_LENGTH + 1}}}))"))
    )
    table = (
        padded.select("is_random", ngram.alias("gram"))
        .groupBy("is_random", "gram")
        .count()
        .toArrow()
    )

    counts = np.zeros((2, *[len(_ALPHABET)] * (CONTEXT_LENGTH + 1)))
    symbols = _BYTE_TO_SYMBOL[flatten_bytes(table["gram"].combine_chunks())[0]].reshape(
        -1, CONTEXT_LENGTH + 1
    )
    counts[table["is_random"].to_numpy().astype(int), *symbols.T] = table[
        "count"
    ].to_numpy()
    return RandomnessModel(
        np.log2(
            _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
        )
    )


def find_secrets(
    docs: DataFrame, model: RandomnessModel, whole_matches: bool = False
) -> DataFrame:
    """Scan the full `text` of each row, returning `doc_id` and the `spans` of detected secrets.

    Each span has a `kind` from `SECRET_KINDS`, and `start` and exclusive `end` offsets in code points. Only
    spans of different kinds can overlap. Null and empty texts produce no spans. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output. Does not shuffle.

    An assignment's span covers only its value. With `whole_matches`, it starts at the key, such as `password`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(broadcast_model.value.spans(texts, whole_matches), _SPANS_TYPE)

    return docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, "text", scan_batch, _SPANS_TYPE).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each range of `text` covered by secret spans with `placeholder`, preserving all rows and columns.

    Rows without secrets, including null texts, are unchanged. For redacted rows, `n_chars` is recomputed if present.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        texts_with_spans = zip(texts.to_pylist(), broadcast_model.value.spans(texts))
        return pa.array(
            [
                placeholder.join(_split_around_spans(text, spans))
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    redacted = apply_text_udf(docs.sparkSession, "text", redact_batch, pa.string())
    is_changed = redacted != sanitize_text("text")
    dtypes = dict(docs.dtypes)
    new_values = {
        name: value
        for name, value in (("text", redacted), ("n_chars", F.length(redacted)))
        if name in dtypes
    }
    updates = {
        name: F.when(is_changed, value.cast(dtypes[name])).otherwise(docs[name])
        for name, value in new_values.items()
    }
    return docs.withColumns(updates)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate the smoothed probability of each symbol given its context.

    Estimates are interpolated with lower-order models and finally with a Markov chain over character classes,
    so that words in languages absent from the training samples still score as words rather than keys.
    """
    if counts.ndim > 2:
        backoff_probs = _transition_probabilities(counts.sum(axis=0))
    else:
        membership = np.repeat(
            np.eye(len(CHARACTER_CLASSES)),
            [len(char_class) for char_class in CHARACTER_CLASSES],
            axis=0,
        )
        class_counts = membership.T @ counts @ membership + 1
        backoff_probs = (
            membership
            @ (class_counts / class_counts.sum(axis=1, keepdims=True))
            @ (membership / membership.sum(axis=0)).T
        )
    estimate = (counts + _PRIOR_COUNT * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + _PRIOR_COUNT
    )
    return (1 - _BACKOFF_SHARE) * estimate + _BACKOFF_SHARE * backoff_probs


def _split_around_spans(text: str, spans: list[tuple[str, int, int]]) -> list[str]:
    """Return the substrings before, between and after the spans, merging overlapping or adjacent spans."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start > cursor or not parts:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return [*parts, text[cursor:]]
