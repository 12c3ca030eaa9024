"""Helpers for composing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a SQL string literal, escaping quotes, backslashes and Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def string_array(values: Iterable[str]) -> str:
    return f"cast(array({', '.join(map(literal, values))}) AS array<string>)"


def all_of(conditions: Iterable[str]) -> str:
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def all_not_null(columns: Iterable[str]) -> str:
    return all_of(f"{column} IS NOT NULL" for column in columns)


def is_one_of(value: str, choices: Iterable[str]) -> str:
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "false"


def only_if(condition: str, value: str) -> str:
    """Return the value when the condition is true, otherwise null."""
    return f"IF({condition}, {value}, NULL)"


def total(values: Iterable[str]) -> str:
    """Return the row-wise sum, evaluated left to right, or null if any value is null."""
    return "(" + " + ".join(values) + ")"


def labels_or_nulls(conditions: Mapping[str, str]) -> str:
    """Build an array with one element per label: the label if its condition is true, otherwise null."""
    return (
        "array("
        + ", ".join(
            only_if(condition, literal(label))
            for label, condition in conditions.items()
        )
        + ")"
    )


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, preserving input order."""
    return f"array_compact({labels_or_nulls(conditions)})"
