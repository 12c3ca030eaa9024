"""Quarantine invalid rows with all their columns, instead of dropping them or failing the build."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.operators.relational import with_columns, filter_without_pushdown
from railtally.plans.diagnostics import (
    IS_VALID_ROW,
    explain_quarantined_rows,
    with_collision_reason,
    with_quarantine_reasons,
)
from railtally.plans.staging import find_invalid_month_rows
from railtally.runtime import temporary_folder, write_and_reopen
from railtally.sources.published import PublishedTable


class InvalidMonthError(ValueError):
    """Raised when a strict run finds route rows whose date is not a valid month."""


def quarantine_invalid_months(
    raw: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the raw route rows that typing leaves out as the table ``invalid_month_rows``, and return them.

    With ``strict``, any such row fails the run, after it was written for inspection.
    """
    table = PublishedTable(raw.sparkSession, f"{output_dir}/invalid_month_rows")
    invalid = table.replace(find_invalid_month_rows(raw))
    if strict:
        count, example = invalid.selectExpr("count(*)", "min(date)").first()
        if count:
            raise InvalidMonthError(
                f"{count} row(s) have a date such as {example!r}; they are in {table.location}."
            )
    return invalid


def quarantine_failing_rows(
    staged: DataFrame, output_dir: str, alone: DataFrame | None = None
) -> DataFrame:
    """Split the staged panel into the tables ``quarantined_rows``, with reasons, and ``clean_rows``.

    Returns the quarantined rows. Every staged row is in exactly one of the two tables. For ``alone``, see
    ``publish_quarantine_split``.
    """
    return publish_quarantine_split(staged, output_dir, alone=alone)[0]


def publish_quarantine_split(
    staged: DataFrame,
    output_dir: str,
    colliding_routes: bool = False,
    alone: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish and return ``quarantined_rows`` and ``clean_rows``.

    With ``colliding_routes``, routes whose keys would collide in the marts are also quarantined. ``alone`` holds
    additional staged rows with unique keys, as identified by ``stage_routes_split``. These rows skip the shuffle and
    are scanned once for both tables, and the clean ones are written only once.
    """
    spark = staged.sparkSession
    quarantined, clean = (
        PublishedTable(spark, f"{output_dir}/{name}")
        for name in ("quarantined_rows", "clean_rows")
    )
    with temporary_folder(spark, "judged") as temp_dir:
        checked = write_and_reopen(with_quarantine_reasons(staged), f"{temp_dir}/rows")
        invalid, candidates = filter_without_pushdown(
            checked, f"NOT {IS_VALID_ROW}"
        ), filter_without_pushdown(checked, IS_VALID_ROW)
        if alone is not None:
            candidates = candidates.unionByName(
                with_quarantine_reasons(alone, keys_are_unique=True)
            )
        if colliding_routes:
            candidates = with_collision_reason(candidates)
        # Both sides of the split share a schema, so drop ``reasons`` to keep it out of the clean files.
        with clean.replace_with_flagged(
            with_columns(candidates, is_clean=IS_VALID_ROW).drop("reasons"), "is_clean"
        ) as rejected:
            return (
                quarantined.replace(
                    invalid.unionByName(explain_quarantined_rows(rejected))
                ),
                clean.read(),
            )
