"""Command-line interface. Run with ``python -m railtally <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from railtally.jobs.build import Build, build_clean_marts, build_marts, register_views
from railtally.jobs.dashboard import control_totals, read_dashboard
from railtally.jobs.fact_refresh import refresh_fact
from railtally.jobs.forecast import evaluate_forecast, publish_forecast
from railtally.jobs.load import load_snapshots
from railtally.jobs.quality import publish_quality_report
from railtally.jobs.refresh import refresh
from railtally.jobs.save import save_downloads
from railtally.jobs.setup import set_up_store
from railtally.plans.load_audit import measure_table_growth
from railtally.queries import (
    diagnostics,
    forecasts,
    ingestion,
    metrics,
    models,
    other_feeds,
    quality,
    revisions,
)
from railtally.runtime import build_session
from railtally.schemas import FEEDS, ROUTES
from railtally.sources.published import MonthlyTable
from railtally.sources.store import RawStore
from railtally.streaming import routes
from railtally.streaming.ingest import read_rejected_files, start_snapshot_ingest

# Exit code for a build that completed but left at least one mart unreleased.
EXIT_UNRELEASED_MARTS = 3

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingestion,
        models,
        quality,
        diagnostics,
        metrics,
        revisions,
        other_feeds,
        forecasts,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
STREAM_STARTERS = {
    "current-versions": routes.start_current_versions,
    "monthly-punctuality": routes.start_monthly_punctuality,
    "violation-counts": routes.start_violation_counts,
}

_ARGUMENTS = {
    "store": {"help": "folder of the raw store"},
    "landing": {
        "help": "landing folder, with one folder of CSV files for each dataset"
    },
    "downloads": {"help": "Parquet table with dataset_id, file_name and content"},
    "marts": {"help": "folder of the marts"},
    "output": {"help": "folder to write to"},
    "inbox": {"help": "folder in which Parquet files of raw route rows appear"},
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "one of the queries listed below",
    },
    "table": {"choices": STREAM_STARTERS, "help": "what to maintain"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a rejected file or an invalid month",
    },
    "--clean": {
        "action": "store_true",
        "help": "set failing rows and colliding routes aside, and build from the rest",
    },
    "--marts": {
        "help": "read the released marts in this folder instead of the raw history, if the query can"
    },
    "--create-tables": {
        "action": "store_true",
        "help": "create missing tables from their first file",
    },
    "--pattern": {
        "default": "*.csv",
        "help": "consider only files whose name matches (default: %(default)s)",
    },
    "--feed": {
        "choices": FEEDS,
        "default": ROUTES.name,
        "help": "table that the files feed (default: %(default)s)",
    },
    "--every": {
        "help": "keep running and look this often, such as '5 minutes'; by default stop when caught up"
    },
    "--save": {"help": "write the whole result as Parquet to this new folder"},
}


def _show_or_save(df: DataFrame, options: argparse.Namespace) -> None:
    if getattr(options, "save", None):
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=60)


def _show_build(result: Build, options: argparse.Namespace) -> int:
    _show_or_save(result.grades.filter("status <> 'pass'"), options)
    _show_or_save(result.summary, options)
    return (
        0 if result.summary.filter("NOT released").isEmpty() else EXIT_UNRELEASED_MARTS
    )


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a store with six empty raw tables and CSV templates for the lookups."""
    set_up_store(spark, options.store)


def _save(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save downloads that differ from the previous snapshot of their dataset."""
    _show_or_save(
        save_downloads(spark.read.parquet(options.downloads), options.landing), options
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the unseen rows of a landing folder to the raw tables."""
    store = RawStore(spark, options.store)
    tables_before = {
        name: store.table(name, feed.payload) for name, feed in FEEDS.items()
    }
    files_df = load_snapshots(
        options.landing,
        store,
        strict=options.strict,
        create_tables=options.create_tables,
        pattern=options.pattern,
    )
    _show_or_save(
        files_df.drop("file_sha256").orderBy(
            "reason", "rows_inserted", ascending=False
        ),
        options,
    )
    _show_or_save(measure_table_growth(tables_before, store.raw_tables()), options)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Hash history written by another loader, as a one-time step to speed up later loads."""
    RawStore(spark, options.store).index_history()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a store's small loads into one."""
    RawStore(spark, options.store).compact()


def _quality(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run data quality checks on the raw tables and write today's report."""
    _show_or_save(
        publish_quality_report(RawStore(spark, options.store), options.output), options
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild and test the star schema, and release the marts that pass."""
    build_fn = build_clean_marts if options.clean else build_marts
    return _show_build(
        build_fn(RawStore(spark, options.store), options.marts, options.strict), options
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute the dashboard KPIs using only the released marts."""
    _show_or_save(read_dashboard(spark, options.marts), options)


def _totals(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show each released mart's row count and control total for downstream reconciliation."""
    _show_or_save(control_totals(spark, options.marts), options)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Save, load, check and build in one run."""
    downloads_df = spark.read.parquet(options.downloads)
    store = RawStore(spark, options.store)
    flags = {
        name: getattr(options, name) for name in ("strict", "create_tables", "clean")
    }
    result = refresh(downloads_df, store, options.output, **flags)
    return _show_build(result.build, options)


def _refresh_fact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild only the months of the punctuality fact table that are affected by new loads."""
    summary_df = refresh_fact(
        MonthlyTable(spark, options.output), RawStore(spark, options.store).raw(ROUTES)
    )
    _show_or_save(summary_df.filter("touched").orderBy("month_start"), options)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate the forecast model on the last year, then publish next month's forecast."""
    store = RawStore(spark, options.store)
    _, errors_df = evaluate_forecast(store, options.marts)
    _show_or_save(errors_df, options)
    _show_or_save(publish_forecast(store, options.marts), options)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load snapshot files as they land."""
    feed = FEEDS[options.feed]
    start_snapshot_ingest(
        spark, options.landing, options.store, feed, options.every
    ).awaitTermination()
    _show_or_save(read_rejected_files(spark, options.store), options)


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table up to date from a stream of raw route rows."""
    stream_df = routes.read_route_stream(spark, options.inbox)
    STREAM_STARTERS[options.table](
        stream_df, options.output, options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query against a store."""
    query = QUERIES[options.name]
    query_kwargs = {"marts_dir": options.marts} if options.marts else {}
    if not query_kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} needs the raw tables, and cannot be answered from the marts."
        )
    _show_or_save(query(spark, options.store, **query_kwargs), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL over the raw tables, the last build's models and the released marts."""
    register_views(RawStore(spark, options.store), options.marts)
    _show_or_save(spark.sql(options.statement), options)


_COMMANDS = {
    "init": (_init, ["store"]),
    "save": (_save, ["downloads", "landing"]),
    "load": (_load, ["landing", "store", "--strict", "--create-tables", "--pattern"]),
    "index": (_index, ["store"]),
    "compact": (_compact, ["store"]),
    "quality": (_quality, ["store", "output"]),
    "build": (_build, ["store", "marts", "--strict", "--clean"]),
    "dashboard": (_dashboard, ["marts", "--save"]),
    "totals": (_totals, ["marts"]),
    "refresh": (
        _refresh,
        ["downloads", "store", "output", "--strict", "--create-tables", "--clean"],
    ),
    "refresh-fact": (_refresh_fact, ["store", "output"]),
    "forecast": (_forecast, ["store", "marts"]),
    "watch": (_watch, ["landing", "store", "--feed", "--every"]),
    "follow": (_follow, ["table", "inbox", "output", "--every"]),
    "query": (_query, ["name", "store", "--marts", "--save"]),
    "sql": (_sql, ["statement", "store", "marts", "--save"]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="railtally", description="A Spark warehouse for rail punctuality exports."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    return (
        options.run(
            SparkSession.getActiveSession() or build_session(options.local), options
        )
        or 0
    )
