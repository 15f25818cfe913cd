"""Queries that run each operator on its full input table with production parameters.

The input folder contains the `documents`, `labels`, `benchmark`, `embeddings` and `pages` Parquet datasets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm import corpus, secret_scan, toxicity
from parcelhouse.llm.backoff import compute_backoff_scores
from parcelhouse.llm.decontamination import flag_contaminated
from parcelhouse.llm.html_text import extract_articles
from parcelhouse.llm.near_duplicates import SimilarityConfig, near_duplicates
from parcelhouse.llm.neighbours import find_nearest_neighbours
from parcelhouse.llm.pieces import encode_documents
from parcelhouse.llm.token_counts import count_tokens, tokenizer_path
from parcelhouse.sources.scratch import scratch_path


def document_token_counts(
    spark: SparkSession,
    folder: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of `limit` tokens.

    If `cache_dir` is not set, a new cache is created for this run in the shared scratch directory.
    """
    tokenizer = tokenizer_path(corpus.COUNTING_TOKENIZER, tokenizer_dir)
    docs = corpus.read(spark, folder, "documents")
    counts = count_tokens(
        docs, tokenizer, cache_dir or scratch_path(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def embedding_neighbours(
    spark: SparkSession, folder: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Search all embeddings for the `k` nearest neighbours of each one whose id is a multiple of `query_step`."""
    vectors = corpus.read(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), k
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a SHA-256 digest of its full regex match spans, and all spans."""
    docs = corpus.read(spark, folder, "documents")
    spans = F.col("spans")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter(
        spans, lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(
        docs, corpus.build_randomness_model(docs), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(secret_scan.format_spans(pattern_spans), 256).alias("base_sha256"),
        secret_scan.format_spans(spans).alias("spans"),
        count_spans(secret_scan.RANDOM_KIND),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = corpus.read(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, corpus.build_toxicity_model(docs, folder))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def document_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return encode_documents(
        corpus.read(spark, folder, "documents"),
        corpus.load_default_piece_model(tokenizer_dir),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return near_duplicates(
        corpus.read(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    articles = extract_articles(corpus.read(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def document_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents (leave-one-out)."""
    return compute_backoff_scores(corpus.read(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item with the highest overlap."""
    return flag_contaminated(
        corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "benchmark")
    )
