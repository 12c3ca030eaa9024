"""Test scalar SQL expressions against plain Python reference implementations."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from railtally.functions.expressions import literal
from railtally.functions.keys import row_hash, surrogate_key
from railtally.functions.parsing import as_count, as_month, as_number
from railtally.functions.routes import route_pair, touches_hub
from railtally.operators.relational import create_local_df
from tests.comparing import assert_same_rows
from tests.messy import EDGE_CASE_MONTHS, EDGE_CASE_NUMBERS

NUMBER_PATTERN = re.compile(
    r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*",
    re.ASCII | re.IGNORECASE,
)


def evaluate(spark, expression: str, *rows: tuple) -> list:
    schema = ", ".join(f"{name} string" for name in "abc"[: len(rows[0])])
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).selectExpr(expression).collect()
    ]


def number_and_count(text: str | None) -> tuple:
    if text is None or not NUMBER_PATTERN.fullmatch(text):
        return text, None, None
    number = float(text)
    count = (
        int(Decimal(number).to_integral_value(ROUND_HALF_UP))
        if math.isfinite(number)
        else None
    )
    return (
        text,
        number,
        count if count is not None and -(2**31) <= count < 2**31 else None,
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_number_parsing_matches_grammar_for_all_short_strings(spark, any_ansi_mode):
    short_texts = (
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("15.e+- d\x01", repeat=size)
    )
    edge_cases = [
        "0.49999999999999994",
        "2147483647.4",
        "2147483647.5",
        "-2147483648.5",
        "1e999",
        "+NAN",
        "infinit",
    ]
    texts = list(
        dict.fromkeys(
            [*short_texts, *edge_cases, "1\N{NO-BREAK SPACE}", *EDGE_CASE_NUMBERS]
        )
    )

    df = create_local_df(spark, [(text,) for text in texts], "a string").repartition(2)

    assert_same_rows(
        df.selectExpr("a", as_number("a"), as_count("a")).collect(),
        map(number_and_count, texts),
    )


def test_month_parsing_requires_four_digit_year_and_one_or_two_digit_month(spark):
    valid_months = {
        "2024-7": date(2024, 7, 1),
        "2025-1": date(2025, 1, 1),
        "2024-12": date(2024, 12, 1),
    }
    texts = [*EDGE_CASE_MONTHS, "2024-12", "2024-012", "2024"]

    assert evaluate(spark, as_month("a"), *zip(texts)) == [
        valid_months.get(text) for text in texts
    ]


def test_row_hash_distinguishes_nulls_and_uses_byte_length_prefix(spark):
    hashes = evaluate(
        spark,
        row_hash("ab"),
        ("é", None),
        (None, "é"),
        ("é", "-"),
        ("é", ""),
        ("", "é"),
    )

    assert hashes[0] == hashlib.md5("2:é-".encode()).hexdigest()
    assert len(set(hashes)) == 5


def test_surrogate_keys_collide_when_concatenated_values_match(spark):
    first, second, with_null = evaluate(
        spark, surrogate_key("a", "b"), ("A-B", "C"), ("A", "B-C"), ("A-B-C", None)
    )

    assert first == second == hashlib.md5(b"A-B-C").hexdigest() != with_null


def test_touches_hub_requires_prefix_with_trailing_space(spark):
    routes = [
        ("PARIS EST", None),
        ("PARIS", "X"),
        ("PARISOT", "X"),
        ("Paris Est", "X"),
        ("X", None),
    ]

    assert evaluate(spark, touches_hub("a", "b"), *routes) == [1, 0, 0, 0, None]


def test_route_pair_ignores_direction(spark):
    assert evaluate(
        spark, route_pair("a", "b"), ("B", "A"), ("A", "B"), ("A", None)
    ) == ["A ↔ B", "A ↔ B", "A ↔ A"]


@pytest.mark.parametrize(
    "text", ["l'île", "back\\slash\\", "${system:user.name}", "line\nbreak", ""]
)
def test_literal_preserves_special_characters(spark, text):
    assert evaluate(spark, literal(text), ("",)) == [text]
