"""Tests that compare rename resolution with a reference implementation that traverses each chain."""

from __future__ import annotations

from random import Random

from railtally.operators.renames import resolve_renames
from tests.builders import make_df
from tests.comparing import assert_same_rows


def resolve_rename_chain(renames: dict[str, str], start: str) -> tuple:
    name, seen = start, set()
    while name in renames and name not in seen:
        seen.add(name)
        name = renames[name]
    return (
        ("station", start, start, None)
        if name in renames
        else ("station", start, name, len(seen))
    )


def test_handles_long_chains_merges_and_cycles(spark):
    random = Random(0)
    renames = {f"chain {n}": f"chain {n + 1}" for n in range(1100)}
    renames |= {f"merged {n}": "chain 7" for n in range(600)}
    renames |= {
        f"cycle {size} {n}": f"cycle {size} {(n + 1) % size}"
        for size in (2, 3, 64)
        for n in range(size)
    }
    renames |= {
        f"tail {n}": random.choice([f"tail {n + 1}"] * 5 + ["cycle 3 0"])
        for n in range(100)
    }
    changes = [
        {"kind": "station", "old_name": old, "new_name": new}
        for old, new in renames.items()
    ]

    resolved = resolve_renames(make_df(spark, "name_changes", changes))

    assert_same_rows(
        resolved.collect(), [resolve_rename_chain(renames, name) for name in renames]
    )


def test_empty_name_changes_return_no_rows(spark):
    assert resolve_renames(make_df(spark, "name_changes", [])).isEmpty()
