"""Resolve chains of renames and mergers to current canonical names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from railtally.operators.relational import with_columns, lookup_with_default
from railtally.operators.versions import get_latest_records
from railtally.runtime import broadcast_if_small, checkpoint


def _apply_pointer_jump(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Advance each unresolved edge to its target's target. A name with no outgoing edge ends the chain.

    Resolved edges join to themselves to avoid skew on a merger's target name. Unresolved edges can still be skewed,
    but only in a broadcast join or a plain shuffle join, where Spark splits skewed partitions.
    """
    next_edges_df = edges_df.selectExpr(
        "kind",
        "old_name AS sought",
        "target AS next",
        "hops AS more",
        "ended AS next_ended",
    )
    keyed_df = with_columns(edges_df, sought="IF(ended, old_name, target)")
    return keyed_df.join(
        broadcast_if_small(next_edges_df, edge_count), ["kind", "sought"], "left"
    ).selectExpr(
        "kind",
        "old_name",
        "coalesce(next, target) AS target",
        "IF(ended, hops, hops + coalesce(more, 0)) AS hops",
        "coalesce(next_ended, true) AS ended",
    )


def resolve_renames(changes_df: DataFrame) -> DataFrame:
    """Return the canonical name for each kind and old name, with the number of ``hops`` needed to reach it.

    Conflicts resolve to the latest entry. A name whose chain enters a cycle maps to itself, with null hops.
    Each iteration doubles the distance covered, so a chain of 1,000 names takes about ten. If an iteration resolves
    no chains, only cycles remain.
    """
    latest_df = get_latest_records(
        changes_df.filter("kind IS NOT NULL AND old_name <> new_name"),
        ["kind", "old_name"],
        ["changed_on", "new_name"],
    )
    edges_df = checkpoint(
        latest_df.selectExpr(
            "kind", "old_name", "new_name AS target", "1L AS hops", "false AS ended"
        )
    )
    edge_count = unresolved_count = edges_df.count()
    while unresolved_count:
        edges_df = checkpoint(_apply_pointer_jump(edges_df, edge_count))
        previous_count = unresolved_count
        unresolved_count = edges_df.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return edges_df.selectExpr(
        "kind",
        "old_name",
        "IF(ended, target, old_name) AS canonical_name",
        "int(IF(ended, hops, NULL)) AS hops",
    )


def canonicalise_names(
    df: DataFrame, columns: Sequence[str], changes_df: DataFrame, kind: str
) -> DataFrame:
    """Replace old names of the given kind in ``columns`` with canonical names. Other names and nulls are unchanged."""
    resolved_df = resolve_renames(changes_df.filter(changes_df["kind"] == kind)).select(
        "old_name", "canonical_name"
    )
    resolved_df = broadcast_if_small(resolved_df)
    for column in columns:
        df = lookup_with_default(
            df, resolved_df, on=column, into=column, default=column
        )
    return df
