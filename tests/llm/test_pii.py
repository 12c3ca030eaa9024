"""Tests for PII detection and redaction, with Python regexes as the reference. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from random import Random

import pytest

from railtally.llm.pii import find_personal_data, redact_personal_data
from railtally.llm.queries import personal_data, table
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, *texts: str | None) -> list[list]:
    result_df = find_personal_data(documents(spark, enumerate(texts)))
    return [
        row.personal_data
        for row in sorted(result_df.select("doc_id", "personal_data").collect())
    ]


def test_core_pii_spans_match_reference_on_random_texts(spark):
    rng = Random(3)
    parts = [
        *"..--++@@__  ()\n0019a𝔸é",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256.",
        "0000000000007.",
        "+33 1 23",
        "456 789",
    ]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "000000000000", " x "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(2000)),
    ]

    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_pii_spans(spark, *texts)
    ]

    assert actual == [reference_pii_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_validators_and_context_determine_matches_and_scores(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [("iban", 0.8)],
        "Konto: DE89370400440532013000.": [("iban", 1.0)],
        "pay GB83 WEST 1234 5698 7654 32": [],
        "SSN 123-45-6789": [("ssn", 0.65)],
        "SSN 666-45-6789": [],
        "lessons 123-45-6789": [],
        "NIR 1 85 05 78 006 084 91": [("nir", 0.7)],
        "NIR 1 85 05 78 006 084 92": [],
        "(555) 010-0199 is my phone": [("local_phone", 0.65)],
        "call about order 555-010-0199": [],
        "10.0.0.1": [("ip", 0.7)],
        "Server 10.0.0.1": [("ip", 1.0)],
        "version 10.0.0.1": [("ip", 0.5)],
        "server" + " " * 41 + "10.0.0.1": [("ip", 0.7)],
    }

    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, *expected)
    ]

    assert dict(zip(expected, actual)) == expected


def test_long_texts_avoid_stack_overflow_and_quadratic_runtime(spark):
    texts = [
        "a" * 10**6 + " @",
        "1" * 10**6,
        "1 " * 10**5,
        "a@b" + ".c" * 10**5,
        "é a@b.c " * 30_000,
    ]

    actual = collect_pii_spans(spark, *texts)

    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 30_000]
    assert actual[4][-1][:3] == ("email", 239_994, 239_999)


def test_redaction_masks_spans_and_preserves_rows_and_columns(spark):
    rows = [
        (1, "𝔸 a@b.c, 1.2.3.4!"),
        (None, "x 1.2.3.4@b.c y"),
        (3, None),
        (4, "clean"),
        (4, "clean"),
    ]
    docs = documents(spark, rows)

    redacted_df = redact_personal_data(docs)

    assert redacted_df.columns == docs.columns
    expected = [
        (1, "𝔸 <EMAIL>, <IP>!"),
        (None, "x <EMAIL> y"),
        (3, ""),
        (4, "clean"),
        (4, "clean"),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)


@pytest.mark.parametrize("operator", [find_personal_data, redact_personal_data])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_report_matches_reference_without_shuffles_or_python_udfs(spark, sample_store):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    report_df = personal_data(spark, sample_store)

    assert_same_rows(
        report_df.collect(),
        [
            build_expected_row(*row[:2])
            for row in table(spark, sample_store, "documents").collect()
        ],
    )
    assert not re.search("Exchange|Python|Arrow", physical_plan(report_df))
