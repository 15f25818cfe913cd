"""Five-stage pipeline that converts raw documents to training token ids. Each stage reads the previous stage's output.

Every stage takes the Spark session, the documents and the corpus directory, which contains `labels` and `benchmark`.
All stages except the last preserve the input schema. Null and empty texts are treated as clean and produce
no token ids, duplicate rows are handled identically, and empty input produces empty output.
"""

import argparse

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from parcelhouse.llm import corpus
from parcelhouse.llm.decontamination import drop_contaminated
from parcelhouse.llm.near_duplicates import drop_near_duplicates
from parcelhouse.llm.pieces import encode_documents
from parcelhouse.llm.secret_scan import redact_secrets
from parcelhouse.llm.toxicity import drop_toxic
from parcelhouse.session import configure
from parcelhouse.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents."""
    return drop_toxic(docs, corpus.build_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity threshold of 0.8 on five-word shingles, keeping the minimum id per group."""
    configure(spark)
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder without dropping any documents."""
    return redact_secrets(docs, corpus.build_randomness_model(docs))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return encode_documents(docs, corpus.load_default_piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = corpus.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as SentencePiece ids."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    conf = SparkConf().setIfMissing("spark.ui.enabled", "false")
    run(
        SparkSession.builder.config(conf=conf).getOrCreate(), args.corpus_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
