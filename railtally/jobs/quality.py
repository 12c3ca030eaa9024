"""Publish a store's data quality report. The store is not modified, and findings never fail the job."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from railtally.plans.quality_report import (
    count_findings,
    compute_counts_by_date,
    profile_tables,
)
from railtally.runtime import run_concurrently
from railtally.sources.files import Folder
from railtally.sources.published import PublishedTable
from railtally.sources.store import RawStore


def publish_quality_report(
    store: RawStore, reports_dir: str, report_date: date | None = None
) -> DataFrame:
    """Write the ``findings`` and ``profile`` tables and a Markdown report under ``<reports_dir>/<report_date>``.

    Returns the findings. Rerunning for the same date publishes a new version of the tables.
    """
    spark = store.spark
    report_date = report_date or datetime.now(UTC).date()
    folder = Folder(spark, f"{reports_dir}/{report_date.isoformat()}")
    findings = PublishedTable(spark, folder / "findings")
    profile = PublishedTable(spark, folder / "profile")
    tables = store.raw_tables()
    name_changes = store.lookup("name_changes")
    counts_by_date = compute_counts_by_date(tables, name_changes)
    published = run_concurrently(
        spark,
        {
            "Profile": lambda: profile.replace(
                profile_tables(tables, counts_by_date).coalesce(1)
            ),
            "Findings": lambda: findings.replace(
                count_findings(tables, name_changes, counts_by_date).coalesce(1)
            ),
        },
    )
    sections = [
        f"## {title}\n\n{_markdown_table(df)}\n" for title, df in published.items()
    ]
    folder.create_text(
        f"report-{findings.version}.md",
        "\n".join([f"# Raw data quality on {report_date}\n", *sections]),
    )
    return published["Findings"]


def _markdown_table(summary: DataFrame) -> str:
    """Render a summary with one row per table or check as a Markdown table."""
    rows = sorted(
        ["" if value is None else str(value) for value in row]
        for row in summary.collect()
    )
    return "\n".join(
        f"| {' | '.join(cells)} |"
        for cells in [summary.columns, ["---"] * len(summary.columns), *rows]
    )
