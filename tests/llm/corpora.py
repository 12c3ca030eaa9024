"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from railtally.operators.relational import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "address",
        "block",
        "bucket",
        "calibrated",
        "chunk",
        "col",
        "content",
        "copies",
        "digest",
        "group",
        "id",
        "ids",
    ),
    *(
        "kept",
        "key",
        "label",
        "length",
        "node",
        "payload",
        "rate",
        "row",
        "score",
        "size",
        "start",
        "text_key",
    ),
    *("threshold", "vector", "body", "span", "n", "matches", "a.b"),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "one",
    "one  two\r\n",
    "é\N{NO-BREAK SPACE}𝔸 \x00 ü\x1f",
    "x" * 5000,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("clash").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_schema: str = "",
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, any ``extra_schema`` fields, and columns to test name collisions."""
    return with_conflicting_columns(
        create_local_df(
            spark, list(rows), f"doc_id long, text string{extra_schema}"
        ).repartition(partitions)
    )


def random_text(rng: Random, n_words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
