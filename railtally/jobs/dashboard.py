"""Read-only dashboard KPIs and control totals over the released marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railtally.jobs.build import TEST_RESULTS_TABLE
from railtally.operators.relational import aggregate, create_local_df, union_all
from railtally.plans.dashboard import compute_dashboard_kpis
from railtally.plans.marts import MART_SOURCES
from railtally.sources.published import PublishedTable
from railtally.sources.releases import ReleaseStore

# The column summed for each mart's control total, which lets consumers verify that they have the complete release.
CONTROL_COLUMNS = {
    "fact_punctuality": "trains_planned",
    "fact_delay_cause": "est_late_trains",
    "dim_route": "months_available",
    "dim_date": "is_disrupted",
    "dim_delay_cause": "sort_order",
}


def read_dashboard(
    spark: SparkSession, marts_dir: str, as_built: bool = False
) -> DataFrame:
    """Compute the dashboard KPIs from the five released marts or, with ``as_built``, from the last build's marts."""
    last_build = PublishedTable(spark, f"{marts_dir}/{TEST_RESULTS_TABLE}").notes.get(
        "build"
    )
    releases = ReleaseStore(spark, marts_dir, last_build)
    read_mart = releases.read_as_built if as_built else releases.read
    return compute_dashboard_kpis({mart: read_mart(mart) for mart in MART_SOURCES})


def control_totals(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Return ``row_count`` and ``control_total`` for each mart's current release. Unreleased marts report 0 rows."""
    releases = ReleaseStore(spark, marts_dir)
    dfs = [
        create_local_df(
            spark,
            [(mart, 0, None) for mart in CONTROL_COLUMNS],
            "mart string, found int, value double",
        )
    ]
    dfs += [
        releases.read(mart).selectExpr(
            f"'{mart}' AS mart", "1 AS found", f"double({column}) AS value"
        )
        for mart, column in CONTROL_COLUMNS.items()
        if releases.has(mart)
    ]
    totals_df = aggregate(
        union_all(dfs), ["mart"], row_count="sum(found)", control_total="sum(value)"
    )
    # Collect eagerly (one row per mart), because the next release moves the underlying files.
    return create_local_df(spark, totals_df.collect(), totals_df.schema)
