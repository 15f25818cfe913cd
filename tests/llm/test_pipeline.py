"""Tests for the corpus pipeline, using synthetic documents with one case per stage. The secret token is fake."""

import pytest

import corpus_pipeline
from parcelhouse.llm.corpus import load_default_piece_model
from parcelhouse.llm.pieces import decode_documents
from parcelhouse.sources.scratch import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    prose,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

BENCHMARK_TEXT = prose("item", 30)


def write_corpus(
    spark,
    output_dir,
    doc_rows: list[tuple],
    label_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> None:
    docs_df = documents(spark, doc_rows, "score", "kept", "ids").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id bigint, toxic int").coalesce(
        1
    ).write.parquet(f"{output_dir}/labels.parquet")
    documents(spark, benchmark_rows).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{output_dir}/benchmark.parquet")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    clean_rows = [(doc_id, prose(doc_id, 100)) for doc_id in range(100)]
    toxic_rows = [
        (doc_id, f"{prose(doc_id, 100)} you idiot") for doc_id in range(100, 131)
    ]
    target_rows = [
        (200, replace_random_words(clean_rows[7][1], 1, 1)),
        (201, f"{prose(201, 50)} {BENCHMARK_TEXT}"),
        (202, "token = 3f9a1c7e5b2d8046af"),
    ]
    labels = [(doc_id, 0) for doc_id, _ in clean_rows] + [
        (doc_id, 1) for doc_id, _ in toxic_rows[:-1]
    ]
    write_corpus(
        spark,
        tmp_path,
        clean_rows + toxic_rows + target_rows + EDGE_CASE_ROWS,
        labels,
        [(0, BENCHMARK_TEXT)],
    )

    docs_df, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert name == "sentencepiece" or docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .subtract(docs_df.select("doc_id"))
            .collect()
        }
    assert list(dropped_ids.values()) == [
        set(range(100, 131)),
        {200, 904},
        {201},
        set(),
        set(),
    ]
    assert input_df.filter("n_chars <> length(text)").isEmpty()

    expected = [
        *clean_rows,
        (202, "token = [REDACTED]"),
        *{(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id != 904},
    ]
    assert to_sorted_tuples(
        decode_documents(docs_df, load_default_piece_model())
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
