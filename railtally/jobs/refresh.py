"""Run the end-to-end pipeline: save downloads, load snapshots, check data quality and build the marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from railtally.jobs.build import Build, build_clean_marts, build_marts
from railtally.jobs.load import load_snapshots
from railtally.jobs.quality import publish_quality_report
from railtally.jobs.save import save_downloads
from railtally.runtime import run_concurrently
from railtally.sources.store import RawStore


@dataclass(frozen=True)
class RefreshResult:
    """The result of each stage of a refresh."""

    saved: DataFrame
    loaded: DataFrame
    findings: DataFrame
    build: Build


def refresh(
    downloads: DataFrame,
    store: RawStore,
    output_dir: str,
    datasets: DataFrame | None = None,
    *,
    strict: bool = False,
    create_tables: bool = False,
    clean: bool = False,
) -> RefreshResult:
    """Run the pipeline from downloads to marts, writing to ``landing``, ``quality`` and ``marts`` in ``output_dir``.

    Each stage starts from persisted state, so an interrupted refresh can be resumed by rerunning it.
    The quality report and the build depend only on the completed load and run concurrently. With ``clean``, the
    build first quarantines rows that would block a mart from being published.
    """
    landing_dir = f"{output_dir}/landing"
    saved = save_downloads(downloads, landing_dir)
    loaded = load_snapshots(
        landing_dir,
        store,
        datasets,
        strict=strict,
        create_tables=create_tables,
        pattern="*",
    )
    build_fn = build_clean_marts if clean else build_marts
    results = run_concurrently(
        store.spark,
        {
            "findings": lambda: publish_quality_report(store, f"{output_dir}/quality"),
            "build": lambda: build_fn(store, f"{output_dir}/marts", strict),
        },
    )
    return RefreshResult(saved, loaded, **results)
