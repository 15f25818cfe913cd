"""Synthetic test documents: generated text and edge-case rows."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "an ber ca do el fi gor hu in jo ka lem mo nu or pa qui ro sen ta ul ve wo xa yo zu".split()
_STOP_WORDS = "the of and a to in is that".split()


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))

    def generate_word() -> str:
        return (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "  two   spaces \n\n and\ttabs  ",
    "naïve Straße ΣΟΦΊΑ 日本語のテキスト。 🙂\N{ZWJ}🙂 no\N{NBSP}break\N{NBSP} \N{EM SPACE} x\x00y",
    "it's <|endoftext|> </s>  <|endoftext|>we'll 12345 ...",
    "z" * 3_000,
    prose("very long", 40_000),
]

# One row per edge-case text, plus a duplicate row and two rows with a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 900),
    (903, "one"),
    (None, "no id"),
    (None, None),
]


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a `doc_id`/`text` DataFrame in up to two partitions, with extra columns to test internal name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_exprs = (f"'clash' AS `{name}`" for name in conflicting_columns)
    return spark.createDataFrame(table).selectExpr("*", *extra_exprs).coalesce(2)


def to_sorted_tuples(rows: DataFrame | list[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
