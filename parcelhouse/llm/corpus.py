"""Read corpus tables and build the production models shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.piece_model import PieceModel, read_piece_model
from parcelhouse.llm.secret_samples import build_labelled_samples
from parcelhouse.llm.secret_scan import RandomnessModel, train_randomness_model
from parcelhouse.llm.token_counts import tokenizer_path
from parcelhouse.llm.toxicity import ToxicityModel, train_toxicity_model
from parcelhouse.session import configure
from parcelhouse.sources.raw import snapshot_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
NUM_FOLDS = 5


def read(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(snapshot_path(corpus_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` belongs to the fold held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def build_toxicity_model(docs: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the `docs` that have labels in `corpus_dir`, excluding the held-out fold."""
    return train_toxicity_model(
        docs, read(docs.sparkSession, corpus_dir, "labels").filter(~is_held_out())
    )


def build_randomness_model(docs: DataFrame) -> RandomnessModel:
    """Train Markov models that use the languages in `docs` as the baseline for non-random text."""
    return train_randomness_model(build_labelled_samples(docs))


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return read_piece_model(tokenizer_path(PIECE_MODEL, tokenizer_dir))
