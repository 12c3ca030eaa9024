"""Load full snapshots into the append-only raw tables, skipping already loaded files and inserting only new rows.

Files from all datasets are loaded in a single batch. The load order (file name, then dataset) is carried in columns,
so the result is the same as loading the files sequentially.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from railtally.functions.expressions import is_one_of, literal, only_if
from railtally.functions.keys import source_file
from railtally.operators.relational import (
    aggregate,
    with_columns,
    create_local_df,
    union_all,
)
from railtally.operators.versions import get_first_records
from railtally.plans.snapshots import (
    FILE,
    LOAD_ORDER,
    accepted_files,
    distinct_lines,
    fingerprint_files,
    new_rows,
    only_files,
    split_files,
    with_known_flag,
)
from railtally.runtime import (
    broadcast_if_small,
    checkpoint,
    run_concurrently,
    temporary_folder,
    write_and_reopen,
)
from railtally.schemas import LOADED, REJECTED, SKIPPED, Feed
from railtally.sources.landing import assign_tables, read_landing
from railtally.sources.snapshot_csv import check_headers, record_lines, with_places
from railtally.sources.store import Load, RawStore, sanitize_column_names

RESULT_COLUMNS = (
    *FILE,
    "table_name",
    "file_sha256",
    "rows_in_file",
    "rows_inserted",
    "status",
    "reason",
)


class RejectedFilesError(ValueError):
    """Raised when a strict load finds malformed files, unknown columns or unregistered datasets. Nothing is stored."""


@dataclass(frozen=True)
class PendingLoad:
    """An uncommitted load whose rows are written but not yet logged or visible.

    ``outcome`` has one row per file, with ``RESULT_COLUMNS`` and, if the file was parsed successfully, its ``header``.
    The ``reason`` of a rejected file is 'unregistered', 'malformed', 'no_such_table' or 'unknown_columns'.
    """

    store: RawStore
    load: Load
    columns: Mapping[str, Sequence[str]]
    outcome: DataFrame

    def commit(self, **notes) -> DataFrame:
        """Log the loaded and skipped files, commit the rows and log atomically, and return the per-file results."""
        self.load.append_log(self.outcome.filter(f"status <> '{REJECTED}'"))
        self.store.commit(self.load, self.columns, **notes)
        return self.outcome.select(*RESULT_COLUMNS)


def load_snapshots(
    landing_dir: str,
    store: RawStore,
    datasets: DataFrame | None = None,
    *,
    strict: bool = False,
    create_tables: bool = False,
    pattern: str = "*.csv",
) -> DataFrame:
    """Load a landing folder into a store, and return what became of each file.

    ``datasets`` says which table each dataset feeds, and defaults to the store's lookup of that name.
    """
    files = read_landing(store.spark, landing_dir, pattern)
    files = assign_tables(
        files, store.lookup("datasets") if datasets is None else datasets
    )
    return write_new_rows(
        files, store, strict=strict, create_tables=create_tables
    ).commit()


def write_new_rows(
    files: DataFrame,
    store: RawStore,
    *,
    strict: bool = False,
    create_tables: bool = False,
) -> PendingLoad:
    """Validate the files and write their new rows to a load-specific folder, without committing.

    With ``strict``, a rejected file aborts the load before anything is written. With ``create_tables``, a missing
    table takes its columns from its first well-formed file; otherwise, that table's files are rejected.
    """
    with temporary_folder(store.spark, "record-lines") as lines_dir:
        parse_files = partial(_parse_new_files, files, store, f"{lines_dir}/by-table")
        steps = {
            "load": store.begin_load,
            "columns": store.payload_columns,
            "files": parse_files,
        }
        results = run_concurrently(store.spark, steps)
        load, columns, (file_metadata, lines) = (
            results["load"],
            results["columns"],
            results["files"],
        )
        dedup_keys = ["dataset_id", "file_sha256"]
        if create_tables:
            columns = {**_first_headers(file_metadata), **columns}
            # Deduplicate per table, so a new table's first file is not skipped as a copy of another table's file.
            dedup_keys.append("table_name")

        file_statuses = checkpoint(_with_status(file_metadata, columns, dedup_keys))
        if strict:
            _raise_if_rejected(file_statuses)
        insert_counts = _append_tables(store, load, columns, file_statuses, lines)
    outcome = with_columns(file_statuses, _source_file=source_file()).join(
        insert_counts, "_source_file", "left"
    )
    outcome = outcome.fillna(0, ["rows_inserted"]).select(*RESULT_COLUMNS, "header")
    return PendingLoad(store, load, columns, checkpoint(outcome))


def get_new_rows(
    files: DataFrame, store: RawStore, feed: Feed, load: Load | None = None
) -> DataFrame:
    """Return the rows from a feed's accepted files that are not yet in its table, aligned to the table's schema."""
    columns = store.columns_of(feed.name)
    if columns is None:
        raise FileNotFoundError(f"The store at {store.path} has no table {feed.name}.")
    lines = record_lines(accepted_files(files, feed.name, columns), columns)
    return _exclude_existing_rows(lines, store, feed.name, columns, load)


def append_new_rows(files: DataFrame, store: RawStore, feed: Feed) -> DataFrame:
    """Append the result of ``get_new_rows``, ignoring the load log, and return the rows as stored.

    Use this to backfill a table that is missing rows from files logged as loaded. The log is not modified.
    """
    load = store.begin_load()
    appended = load.append_rows(feed.name, get_new_rows(files, store, feed, load))
    store.commit(load, {feed.name: store.columns_of(feed.name)})
    return appended


def create_store(files: DataFrame, store: RawStore) -> DataFrame:
    """Run the initial load of an empty store and report each new table's columns, rejected files and row count."""
    pending = write_new_rows(files, store, create_tables=True)
    pending.commit()
    count_tasks = {
        name: store.table(name, payload_columns).count
        for name, payload_columns in pending.columns.items()
    }
    row_counts = list(run_concurrently(store.spark, count_tasks).items())
    sort_key = f"struct({', '.join(LOAD_ORDER)})"
    tables = aggregate(
        pending.outcome.filter("header IS NOT NULL"),
        ["table_name"],
        first_file=f"min_by({source_file()}, {sort_key})",
        payload_columns=f"min_by(header, {sort_key})",
        files_refused=f"count_if(status = '{REJECTED}')",
    )
    return tables.join(
        create_local_df(
            store.spark, row_counts, "table_name string, rows_total bigint"
        ),
        "table_name",
    )


def _exclude_existing_rows(
    lines: DataFrame,
    store: RawStore,
    table: str,
    columns: Sequence[str],
    load: Load | None,
    line_count: int | None = None,
) -> DataFrame:
    """Return the ``new_rows`` in ``lines``. The distinct lines and existing hashes are computed concurrently."""
    get_hashes = partial(store.payload_hashes, table, columns, load)
    inputs = run_concurrently(
        store.spark,
        {"lines": partial(distinct_lines, lines, line_count), "hashes": get_hashes},
    )
    return new_rows(*inputs["lines"], sanitize_column_names(columns), inputs["hashes"])


def _parse_new_files(
    files: DataFrame, store: RawStore, lines_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each file's hash and metadata, and the record lines of files that are not yet in the load log.

    Lines are partitioned by table so each table reads only its own, and large files are split across tasks.
    """
    fingerprints = checkpoint(with_known_flag(fingerprint_files(files), store.log()))
    to_parse = fingerprints.filter("NOT is_known AND table_name IS NOT NULL")
    new_files = only_files(files.filter("NOT octet_length(content) <=> 0"), to_parse)
    lines = split_files(new_files).selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (position, line)"
    )
    first_row_header = only_if("is_first AND coalesce(position, 0) = 0", "header")
    lines = lines.selectExpr(
        *FILE, "table_name", f"{first_row_header} AS header", "record_count", "line"
    )
    lines = write_and_reopen(lines, lines_dir, partition_by=["table_name"])
    file_metadata = lines.filter("header IS NOT NULL").select(
        *FILE, "header", "record_count"
    )
    return fingerprints.join(file_metadata, FILE, "left"), lines.select(
        *FILE, "table_name", "line"
    )


def _first_headers(file_metadata: DataFrame) -> dict[str, list[str]]:
    """Return the header of each table's first well-formed file."""
    first_files = get_first_records(
        file_metadata.filter("header IS NOT NULL"), ["table_name"], LOAD_ORDER
    )
    return dict(first_files.select("table_name", "header").collect())


def _with_status(
    file_metadata: DataFrame,
    columns: Mapping[str, Sequence[str]],
    dedup_keys: Sequence[str],
) -> DataFrame:
    """Add ``status``, ``reason`` and ``rows_in_file``. Among duplicate files, only the first accepted one is loaded."""
    first_accepted = f"min({only_if('accepted', 'file_name')}) OVER (PARTITION BY {', '.join(dedup_keys)})"
    file_statuses = with_columns(
        check_headers(file_metadata, columns),
        status=f"CASE WHEN is_known OR file_name > {first_accepted} THEN '{SKIPPED}' "
        f"WHEN accepted THEN '{LOADED}' ELSE '{REJECTED}' END",
    )
    return with_columns(
        file_statuses,
        rows_in_file=only_if(f"status = '{LOADED}'", "record_count"),
        reason=f"CASE WHEN status <> '{REJECTED}' THEN NULL "
        "WHEN table_name IS NULL THEN 'unregistered' WHEN header IS NULL THEN 'malformed' "
        f"WHEN {is_one_of('table_name', columns)} THEN 'unknown_columns' ELSE 'no_such_table' END",
    )


def _append_tables(
    store: RawStore,
    load: Load,
    columns: Mapping[str, Sequence[str]],
    file_statuses: DataFrame,
    lines: DataFrame,
) -> DataFrame:
    """Append the loaded files' new rows to their tables concurrently and count the rows written per file."""
    loaded_files = file_statuses.filter("rows_in_file > 0")

    def append_table(table: str, file_count: int, line_count: int) -> DataFrame:
        payload_columns = columns[table]
        table_filter = f"table_name = {literal(table)}"
        column_positions = with_places(
            loaded_files.filter(table_filter).select(*FILE, "header"), payload_columns
        )
        table_lines = lines.filter(table_filter).join(
            broadcast_if_small(column_positions, file_count), FILE
        )
        rows = _exclude_existing_rows(
            table_lines, store, table, payload_columns, load, line_count
        )
        return load.append_rows(table, rows).select("_source_file")

    tables = aggregate(
        loaded_files, ["table_name"], files="count(*)", lines="sum(rows_in_file)"
    ).collect()
    written = run_concurrently(
        store.spark,
        {table: partial(append_table, table, *counts) for table, *counts in tables},
    )
    sources = union_all(
        [create_local_df(store.spark, [], "_source_file string"), *written.values()]
    )
    return aggregate(sources, ["_source_file"], rows_inserted="count(*)")


def _raise_if_rejected(file_statuses: DataFrame) -> None:
    count, example = (
        file_statuses.filter(f"status = '{REJECTED}'")
        .selectExpr("count(*)", f"min({source_file()})")
        .first()
    )
    if count:
        raise RejectedFilesError(
            f"{count} file(s) are damaged, unregistered or have unknown columns, such as {example}."
        )
