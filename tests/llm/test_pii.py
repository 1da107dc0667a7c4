"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimrisk.llm import pii, queries
from claimrisk.llm.pii_planting import plant
from claimrisk.llm.pii_spans import PII_KINDS, find_base_spans
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    create_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NON_PII_TEXTS = [
    "2024-05-17",
    "12:30:45",
    "1999-2004",
    "meet at noon.",
    "Version 2.0.",
    "300.1.2.3",
    "order 2025550143",
    "ISBN 978-3-16-148410-0",
    "3.141592653",
    "1 250 000",
    "9807915762804491",
    " ".join(str(1_000 + 37 * i) for i in range(150)),
]
PII_FRAGMENTS = [
    *"@.-+ ()_aé01٣",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "0000",
    "4111 1111 1111 1111",
    "+1 555",
    "00255",
]


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.sub("[^0-9]", "", value)]
        luhn_checksum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_checksum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind in PII_KINDS
        for m in re.finditer(PII_PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(
        pii.generate_synthetic_examples(documents(spark, make_edge_case_rows()))
    )


def find_pii_matches(model, text):
    return [
        (kind, text[start:end])
        for kind, start, end, *_ in model.find(pa.array([text]))[0]
    ]


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert sorted(find_base_spans(text)) == sorted(reference_spans(text))


@pytest.mark.parametrize(
    ("before", "kind", "value"),
    [
        ("", "email", "jane.doe [at] example [dot] org"),
        ("", "email", "jane(at)example.org"),
        ("", "ip", "2001:db8::8a2e:370:7334"),
        ("", "ip", "203[.]0[.]113[.]7"),
        ("", "card", "4111.1111.1111.1111"),
        ("card: ", "card", "4111 1111 1111 1112"),
        ("", "phone", "(202) 555-0143"),
        ("phone ", "phone", "2025550143"),
    ],
)
def test_model_detects_pii_missed_by_regexes(model, before, kind, value):
    assert find_pii_matches(model, f"Tane so {before}{value} kado me.") == [
        (kind, value)
    ]


@pytest.mark.parametrize("harmless", NON_PII_TEXTS, ids=lambda text: text[:24])
def test_no_false_positives_on_pii_lookalikes(model, harmless):
    assert find_pii_matches(model, f"Tane so {harmless} kado me.") == []


def test_model_extends_partial_base_match(model):
    assert find_pii_matches(model, "so jörg@example.org me") == [
        ("email", "jörg@example.org"),
        ("email", "rg@example.org"),
    ]


def test_held_out_precision_and_recall(model):
    texts, labels = zip(
        *(plant(generate_text(20, seed), seed) for seed in range(1_500))
    )
    detected = [
        (row, *span)
        for row, spans in enumerate(model.find(pa.array(texts)))
        for span in spans
    ]
    true_spans = {(row, *span) for row, spans in enumerate(labels) for span in spans}
    base_spans, model_spans = (
        {span[:4] for span in detected if span[4] == is_base}
        for is_base in (True, False)
    )
    assert len(model_spans & true_spans) > 0.97 * len(model_spans)
    assert (
        len((base_spans | model_spans) & true_spans)
        > 0.92 * len(true_spans)
        > 2 * len(base_spans & true_spans)
    )


def test_redacts_adjacent_and_overlapping_spans(spark, model):
    texts = [
        "😀 a@example.org, 4111111111111111 5555555555554444!",
        "+3782 822463 10005 or 192.0.2.1",
        None,
        "clean",
    ]
    redacted = collect_by_doc_id(
        pii.redact_personal_data(
            with_conflicting_columns(
                create_documents_from_texts(spark, texts), "_redacted"
            ),
            model,
        )
    )
    assert redacted.text.tolist() == [
        "😀 [EMAIL], [CARD] [CARD]!",
        "[PHONE] or [IP]",
        None,
        "clean",
    ]


def test_handles_edge_case_rows_and_quadratic_regex_inputs(spark, model):
    pathological_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "+1" + " " * 300_000,
        "1 " * 3_000,
    ]
    rows = make_edge_case_rows() + [
        (100 + i, f"{text}\nend@example.org", None, None, None)
        for i, text in enumerate(pathological_texts)
    ]
    result_rows = pii.detect_pii(
        with_conflicting_columns(documents(spark, rows), "spans"), model
    ).collect()
    assert len(result_rows) == len(rows)
    offsets_from_end = [
        (row.doc_id, len(row.text) - span.start)
        for row in result_rows
        for span in row.spans
    ]
    assert offsets_from_end == [(100 + i, 15) for i in range(4)]


def test_query_hashes_and_counts_base_spans(spark, medium_data, sample_documents):
    for row in (
        collect_by_doc_id(queries.find_personal_data(spark, medium_data))
        .join(sample_documents)
        .itertuples()
    ):
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(row.text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in PII_KINDS
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9@]", row.text) or not row.spans
        )
