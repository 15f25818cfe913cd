"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest

from parcelhouse.llm.corpus import build_randomness_model
from parcelhouse.llm.queries import document_secrets
from parcelhouse.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_randomness_model,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents, to_sorted_tuples, prose

FAKE_SECRET = "q7ZxK2mPv9LrT4wYb8NcJ3hD"


@pytest.fixture(scope="module")
def model(spark):
    return build_randomness_model(
        documents(spark, [(doc_id, prose(doc_id, 300)) for doc_id in range(20)])
    )


def find_pattern_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.I | re.A)
    spans = [
        ("assign", *match.span(group)) for match in assignments if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(model):
    fragments = [
        "token",
        "API_KEY",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "0123abcd",
        "ABCDEFG",
        "🙂",
        ".",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=25)) for seed in range(2_000)
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in model.spans(pa.array(texts))
    ]
    assert actual == [find_pattern_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789abcdef",
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ],
)
def test_unseen_keys_are_classified_as_random(model, alphabet):
    keys = ["".join(random.Random(seed).choices(alphabet, k=32)) for seed in range(300)]
    assert model.is_random(keys).mean() >= 0.95


def test_unseen_identifiers_are_not_classified_as_random(model):
    names = """
        getElementsByClassName ConcurrentModificationException XMLHttpRequestUpload MAX_RETRY_ATTEMPTS_EXCEEDED
        internationalization Donaudampfschifffahrtsgesellschaft org/apache/spark/sql/catalyst/expressions
        how-to-bake-sourdough-bread-2021-04-17 test_rounding_of_halves_float64 shouldComponentUpdate
        pneumonoultramicroscopic kubernetes-dashboard-settings convertUtf8ToBase64String ----------------
    """.split()
    assert [
        name for name, is_random in zip(names, model.is_random(names)) if is_random
    ] == []


def test_model_reports_code_point_offsets_and_does_not_flag_edge_case_rows(
    spark, model
):
    results = find_secrets(
        documents(
            spark, [(1, f"🙂 use {FAKE_SECRET}== here"), *EDGE_CASE_ROWS], "spans"
        ),
        model,
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS) + 1
    assert [row for row in results if row.spans] == [(1, [("random", 6, 32)])]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark, model):
    text = f'{FAKE_SECRET} and token = "3f9a1c7e5b2d8046af13c9e7" end'
    redacted_df = redact_secrets(
        documents(spark, [(1, text), *EDGE_CASE_ROWS], "spans"), model, "#"
    )
    expected = [(1, '# and token = "#" end'), *EDGE_CASE_ROWS]
    assert to_sorted_tuples(redacted_df) == to_sorted_tuples(
        [(*row, "clash") for row in expected]
    )


def test_handles_no_valid_training_samples_and_empty_input(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("x", None)], "sample string, is_random boolean"
    )
    model = train_randomness_model(samples_df)
    assert not model.is_random([FAKE_SECRET]).any()
    assert find_secrets(documents(spark, []), model).collect() == []


def test_reported_assignment_span_includes_name_but_min_length_applies_to_value(
    spark, tmp_path
):
    spans_by_text = {
        '🙂 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "api_key:AKIA0000000000ZZZZ": "assign:0:26,access:8:26",
        "password = elevenchars, secret=twelve.chars": "assign:24:43",
        None: "",
    }
    documents(spark, list(enumerate(spans_by_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row, spans in zip(
        sorted(document_secrets(spark, str(tmp_path)).collect()),
        spans_by_text.values(),
        strict=True,
    ):
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if not span.startswith("random")
        ] == spans.split(",")


def test_sample_corpus_matches_reference(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample.path}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    results = document_secrets(spark, sample.path).collect()
    assert len(results) == len(texts)
    for row in results:
        spans = find_pattern_spans(texts[row.doc_id], group=0)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        span_types = [span[0] for span in spans]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            map(span_types.count, ("assign", "access", "hex"))
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(formatted_spans)
