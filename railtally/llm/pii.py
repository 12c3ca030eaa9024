"""PII detection and redaction: regexes find candidate spans, validators check them, and context words adjust the score.

Runs as a single projection of Spark SQL expressions, with no shuffle and no Python on the executors. The patterns avoid
backtracking and recursion, which keeps the runtime close to linear on very long texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from railtally.functions.expressions import literal, quoted

CONTEXT_CHARS = 40
SUPPORT_BONUS = 0.3
DOUBT_PENALTY = 0.2
MIN_SCORE = 0.5


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` so it is evaluated once; in a lambda, Spark would re-evaluate it for every element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_scan(array_expr: str, combine_expr: str) -> str:
    """Build SQL for a prefix scan in log2(size) passes, where ``combine_expr`` combines ``mine`` and ``earlier``."""
    strides = (
        "transform(sequence(0, int(log2(size(items) + 1))), bit -> shiftleft(1, bit))"
    )
    combined = _let("earlier", "totals[at - reach]", combine_expr)
    scan_step = f"transform(totals, (mine, at) -> IF(at < reach, mine, {combined}))"
    return _let(
        "items",
        array_expr,
        f"aggregate({strides}, items, (totals, reach) -> {scan_step})",
    )


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _mod_97(value: str) -> str:
    """Build SQL for an arbitrary-length number modulo 97, mapping the letters A-Z to 10-35."""
    append_symbol = "IF(symbol <= '9', rest * 10 + ascii(symbol) - 48, rest * 100 + ascii(symbol) - 55)"
    return f"aggregate(split({value}, ''), 0, (rest, symbol) -> {append_symbol} % 97)"


def is_card_number(value: str) -> str:
    """Build a SQL predicate that requires 12 to 19 digits with a valid Luhn checksum."""
    weighted = "transform(split(reverse(digits), ''), (digit, at) -> int(digit) * (1 + at % 2))"
    total = f"aggregate({weighted}, 0, (total, term) -> total + IF(term > 9, term - 9, term))"
    return _let(
        "digits",
        _digits(value),
        f"IF(length(digits) < 12 OR length(digits) > 19, false, {total} % 10 = 0)",
    )


def is_ip_address(value: str) -> str:
    return f"forall(split({value}, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"


def is_phone_number(value: str) -> str:
    return _let(
        "n_digits", f"length({_digits(value)})", "n_digits >= 9 AND n_digits <= 15"
    )


def is_iban(value: str) -> str:
    """Build the IBAN checksum predicate: with the first four characters moved to the end, the value mod 97 is 1."""
    remainder = _mod_97("concat(substring(compact, 5), substring(compact, 1, 4))")
    return _let("compact", f"replace({value}, ' ', '')", f"{remainder} = 1")


def is_french_insurance_number(value: str) -> str:
    """Build the NIR checksum predicate: the last two digits equal 97 - (the first 13 digits mod 97)."""
    return _let(
        "digits",
        _digits(value),
        f"97 - {_mod_97('substring(digits, 1, 13)')} = int(substring(digits, 14))",
    )


def is_social_security_number(value: str) -> str:
    """Build a SQL predicate that rejects SSNs whose area, group or serial number is never issued."""
    return f"NOT {value} RLIKE '^(000|666|9)|-00-|-0000'"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern`` in texts that contain ``marker``. ``validator``
    maps a match's SQL expression to a predicate; a failing match is dropped and its substrings are not retried.
    ``score`` is the base score, raised by a nearby ``support`` word and lowered by a nearby ``doubt`` word.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str = "example|sample|dummy"
    validator: Callable[[str], str] = lambda value: "true"
    marker: str = ""


# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
_IBAN_SHAPES = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_PHONE_WORDS = "phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono"
_PRODUCT_WORDS = "order|invoice|isbn|serial|tracking|part"

# These base scores are high enough to meet the default threshold even after the context penalty.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        support="mail|email|contact|write|courriel|correo",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.7,
        support="ip|host|server|address|client|login",
        doubt="version|release|section",
        validator=is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        support="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        doubt=_PRODUCT_WORDS,
        validator=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        validator=is_phone_number,
        marker="+",
    ),
)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_SHAPES})(?![A-Za-z0-9])",
        score=0.8,
        support="iban|account|bank|transfer|konto|compte|cuenta",
        validator=is_iban,
    ),
    # The patterns below are prone to false positives, so they need a supporting context word to meet the threshold.
    Recognizer(
        "nir",
        r"[12](?<![0-9]{2}) ?[0-9]{2} ?[0-9]{2} ?[0-9]{2} ?[0-9]{3} ?[0-9]{3} ?[0-9]{2}(?![0-9])",
        score=0.4,
        support="nir|insee|sécurité sociale|sécu",
        doubt=_PRODUCT_WORDS,
        validator=is_french_insurance_number,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.35,
        support="ssn|social security|taxpayer",
        doubt=_PRODUCT_WORDS,
        validator=is_social_security_number,
        marker="-",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+]|[0-9][ -])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?!-?[0-9])",
        score=0.35,
        support=_PHONE_WORDS,
        doubt=_PRODUCT_WORDS,
        marker="-",
    ),
)


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "personal_data",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add an array of PII spans (``kind``, ``start``, ``end``, ``score``), sorted by start and then by recognizer.

    Offsets are zero-based code point positions with an exclusive end. Spans of different kinds may overlap. Null or
    empty text has no spans. Rows are processed independently and without truncation, so duplicate rows get identical
    spans and empty input gives empty output. Other columns pass through, including nulls, except that an existing
    ``output_col`` is overwritten.
    """
    return docs.withColumn(
        output_col,
        expr(_let("body", _text(text_col), _detect_spans(recognizers, min_score))),
    )


def redact_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Overlapping spans use the first one's placeholder.

    Null text becomes an empty string; other behaviour matches ``find_personal_data``.
    """
    max_ends = _prefix_scan(
        "concat(array(0), transform(spans, span -> span.end))",
        "greatest(mine, earlier)",
    )
    gap = "array_join(slice(letters, covered[n] + 1, span.start - covered[n]), '')"
    placeholder = "concat('<', upper(span.kind), '>')"
    segments = f"transform(spans, (span, n) -> IF(span.start < covered[n], '', concat({gap}, {placeholder})))"
    rebuilt = f"concat(array_join({segments}, ''), substring(body, element_at(covered, -1) + 1))"
    rebuilt = _let("letters", "split(body, '')", _let("covered", max_ends, rebuilt))
    redacted = _let(
        "spans",
        _detect_spans(recognizers, min_score),
        f"IF(size(spans) = 0, body, {rebuilt})",
    )
    return docs.withColumn(text_col, expr(_let("body", _text(text_col), redacted)))


def _text(text_col: str) -> str:
    return f"coalesce(string({quoted(text_col)}), '')"


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> str:
    """Build SQL for all recognizers' spans in ``body`` that score at least ``min_score``."""
    spans_by_kind = ", ".join(
        _confirmed_spans(recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    )
    sorted_spans = f"sort_array(flatten(filter(array({spans_by_kind}), found -> found IS NOT NULL)))"
    output_struct = "named_struct('kind', span.kind, 'start', span.start, 'end', span.end, 'score', span.score)"
    return f"transform(filter({sorted_spans}, span -> span.score >= {min_score}D), span -> {output_struct})"


def _confirmed_spans(recognizer: Recognizer, rank: int) -> str:
    """Build SQL for one recognizer's validated spans in ``body``, or null if there are none.

    Spark does not return match offsets, so they are computed as a prefix sum over the lengths of the matches and the
    gaps between them. The gaps also provide the context window, which therefore stops at the neighbouring match.
    """
    pattern = literal(recognizer.pattern)
    ends = _prefix_scan(
        "transform(matches, (hit, n) -> length(gaps[n]) + length(hit))",
        "mine + earlier",
    )
    context = f"concat(substring(gaps[n], -{CONTEXT_CHARS}), ' ', substring(gaps[n + 1], 1, {CONTEXT_CHARS}))"
    support, doubt = (
        literal(rf"(?iu)(?<!\pL)(?:{words})(?!\pL)")
        for words in (recognizer.support, recognizer.doubt)
    )
    adjustment = f"IF(near RLIKE {support}, {SUPPORT_BONUS}, 0) - IF(near RLIKE {doubt}, {DOUBT_PENALTY}, 0)"
    score = _let(
        "near", context, f"double(least(1, {recognizer.score} + {adjustment}))"
    )
    span = (
        f"named_struct('start', ends[n] - length(matches[n]), 'rank', {rank}, 'end', ends[n], "
        f"'kind', {literal(recognizer.kind)}, 'score', {score})"
    )
    span_array = _let(
        "gaps",
        f"split(body, {pattern}, -1)",
        _let("ends", ends, f"transform(confirmed, n -> {span})"),
    )
    valid_indices = f"filter(transform(matches, (hit, n) -> IF({recognizer.validator('hit')}, n, -1)), n -> n >= 0)"
    valid_spans = _let(
        "confirmed", valid_indices, f"IF(size(confirmed) > 0, {span_array}, NULL)"
    )
    detection_expr = _let(
        "matches", f"regexp_extract_all(body, {pattern}, 0)", valid_spans
    )
    return f"IF(contains(body, {literal(recognizer.marker)}), {detection_expr}, NULL)"
