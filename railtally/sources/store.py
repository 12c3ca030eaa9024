"""The raw store: append-only raw tables, their load log and the lookup tables.

Layout::

    <store>/<table>.parquet, load_log.parquet    historical data predating the first load (optional)
    <store>/<lookup>.parquet or <lookup>.csv     manually maintained lookup tables
    <store>/loads/<load id>/tables/<table>/      rows appended by one load
    <store>/loads/<load id>/log/                 that load's log entries
    <store>/loads/<load id>/history_hashes/      hashes of historical rows, persisted by each table's first load
    <store>/_manifests/                          manifests listing the committed loads

A plain directory of Parquet tables is therefore a store with no loads. Readers list only committed load directories,
so orphan files from an interrupted load add no read cost, and rows become visible atomically with their log entries.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally.functions.expressions import literal, quoted
from railtally.functions.keys import row_hash
from railtally.operators.relational import create_local_df
from railtally.runtime import run_concurrently, new_scratch_path, write_and_reopen
from railtally.schemas import (
    DOWNLOADS_SCHEMA,
    FEEDS,
    LINEAGE_COLUMNS,
    LOG_SCHEMA,
    LOOKUP_SCHEMAS,
    Feed,
)
from railtally.sources.files import Folder, Manifest, escape_name
from railtally.sources.lookups import read_lookup


def sanitize_column_names(columns: Sequence[str]) -> list[str]:
    """Return the names under which payload columns are stored.

    Source names are preserved, with trailing underscores added on a collision with an earlier column or a name
    reserved by the loader. The comparison ignores case because Spark column names are case-insensitive.
    """
    used_names = {"_row_hash", *LINEAGE_COLUMNS, "dataset_id", "file_name"}
    sanitized_names = []
    for name in columns:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        sanitized_names.append(name)
    return sanitized_names


class RawStore:
    """A view of the store as of when it was opened, plus any loads committed through this instance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._manifest = Manifest(self._folder)
        base_path = self._manifest.content.get("base")
        self._base = Folder(spark, base_path) if base_path else self._folder

    @property
    def path(self) -> str:
        return self._folder.uri

    @property
    def notes(self) -> dict:
        """Commit metadata as of the latest load, such as a stream's batch ID."""
        return self._manifest.content.get("notes", {})

    def raw(self, feed: Feed) -> DataFrame:
        """Read all committed row versions of a feed using its declared schema."""
        if not self._manifest.number:
            return self._scan(feed.schema, [self._base / f"{feed.name}.parquet"])
        return self._scan(
            feed.schema, self._history(feed.name) + self._appended(feed.name)
        )

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(feed) for name, feed in FEEDS.items()}

    def table(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read all committed row versions of any table, given the payload columns it was created with."""
        return self._scan(
            _raw_schema(columns), self._history(name) + self._appended(name)
        )

    def log(self) -> DataFrame:
        return self._scan(LOG_SCHEMA, self._history("load_log") + self._logs)

    def lookup(self, name: str) -> DataFrame:
        """Read a manually maintained lookup table, preferring CSV and falling back to Parquet."""
        if self._base.has(f"{name}.csv"):
            return read_lookup(
                self.spark, self._base / f"{name}.csv", LOOKUP_SCHEMAS[name]
            )
        return self._scan(LOOKUP_SCHEMAS[name], [self._base / f"{name}.parquet"])

    def downloads(self) -> DataFrame:
        """Read the table of downloaded exports, with one row per file."""
        files_df = self._scan(DOWNLOADS_SCHEMA, [self._base / "snapshot_files.parquet"])
        # Exports compress so well that size-based input splits can leave most cores idle during parsing.
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            files_df.repartition(parallelism, "dataset_id", "file_name")
            if files_df.rdd.getNumPartitions() < parallelism
            else files_df
        )

    def columns_of(self, name: str) -> list[str] | None:
        """Return a table's payload columns in hashing order, or None if the table does not exist."""
        if name in self._columns or not (history_paths := self._history(name)):
            return self._columns.get(name)
        return [
            column
            for column in self.spark.read.parquet(*history_paths).columns
            if column not in ("_row_hash", *LINEAGE_COLUMNS)
        ]

    def payload_columns(self) -> dict[str, list[str]]:
        """Return the payload columns of every existing table, keyed by table name."""
        columns_by_table = run_concurrently(
            self.spark,
            {name: partial(self.columns_of, name) for name in (*FEEDS, *self._columns)},
        )
        return {name: columns for name, columns in columns_by_table.items() if columns}

    def payload_hashes(
        self, name: str, columns: Sequence[str], load: Load | None = None
    ) -> DataFrame:
        """Return the ``_row_hash`` that a load would compute for each stored row.

        For rows appended by loads, only that column is read. Historical rows use a different hashing scheme, so their
        payloads are rehashed each time, until a ``load`` or ``index_history`` persists the hashes for reuse.
        """
        if name in self._indexes:
            return self._scan(
                "_row_hash string", [self._indexes[name], *self._appended(name)]
            )
        history_hashes_df = self._history_hashes(name, columns)
        if load and self._history(name):
            load.history_hashes[name] = (
                f"loads/{load.load_id}/history_hashes/{escape_name(name)}"
            )
            history_hashes_df = write_and_reopen(
                history_hashes_df, self._folder / load.history_hashes[name]
            )
        return history_hashes_df.unionByName(
            self._scan("_row_hash string", self._appended(name))
        )

    def index_history(self) -> None:
        """Persist the hashes of historical rows so that later loads do not need to scan their payloads."""
        folder = f"history-hashes-{uuid.uuid4().hex}"
        columns_by_table = {
            name: columns
            for name, columns in self.payload_columns().items()
            if self._history(name)
        }
        paths = {name: f"{folder}/{escape_name(name)}" for name in columns_by_table}

        def write_hashes(name: str) -> None:
            self._history_hashes(name, columns_by_table[name]).write.parquet(
                self._folder / paths[name]
            )

        run_concurrently(
            self.spark, {name: partial(write_hashes, name) for name in columns_by_table}
        )
        self._manifest.publish(history_hashes=paths)

    def copy(self, path: str | None = None) -> RawStore:
        """Create a shallow clone of this store, by default in the shared scratch directory.

        Data files are immutable, so the clone references them instead of copying them. Later loads into either store
        are not visible in the other.
        """
        target = Folder(self.spark, path or new_scratch_path(self.spark, "store"))
        manifest = Manifest(target)
        if manifest.number:
            raise FileExistsError(f"There is a store at {target.uri} already.")
        loads = [{**load, "folder": self._folder_of(load)} for load in self._loads]
        manifest.publish(
            base=self._base.uri,
            loads=loads,
            columns=self._columns,
            history_hashes=self._indexes,
        )
        return RawStore(self.spark, target.uri)

    def declare(self, *feeds: Feed) -> None:
        """Create any missing feed tables as empty tables, so that files are validated against a known schema."""
        existing = self.payload_columns()
        missing = {
            feed.name: list(feed.payload) for feed in feeds if feed.name not in existing
        }
        if missing:
            self._manifest.publish(columns={**existing, **missing})

    def begin_load(self) -> Load:
        """Start a load with a timestamp strictly later than every stored one, even under clock skew."""
        now = datetime.now(UTC).replace(tzinfo=None)
        last_loaded_at = self._newest_timestamp()
        load_id = str(uuid.uuid4())
        loaded_at = (
            max(now, last_loaded_at + timedelta(microseconds=1))
            if last_loaded_at
            else now
        )
        return Load(load_id, loaded_at, self._folder / f"loads/{load_id}")

    def commit(self, load: Load, columns: Mapping[str, Sequence[str]], **notes) -> None:
        """Atomically publish a load's rows and log entries, and record each table's payload columns."""
        self._manifest.publish(
            loads=[*self._loads, load.entry()],
            columns={**self._columns, **columns},
            history_hashes={
                **self._manifest.content.get("history_hashes", {}),
                **load.history_hashes,
            },
            notes={**self.notes, **notes},
        )

    def compact(self) -> None:
        """Compact all loads into one so that readers open fewer files. Rows and log entries are unchanged."""
        if len(self._loads) < 2:
            return
        load_id = str(uuid.uuid4())
        tables = {name for load in self._loads for name in load["tables"]}
        compacted_load = Load(
            load_id,
            self._newest_timestamp(),
            self._folder / f"loads/{load_id}",
            tables,
            logged=True,
        )
        dfs_by_path = {
            f"{compacted_load.folder}/log": self._scan(LOG_SCHEMA, self._logs)
        }
        for name in tables:
            df = self._scan(_raw_schema(self._columns[name]), self._appended(name))
            dfs_by_path[f"{compacted_load.folder}/tables/{escape_name(name)}"] = df
        write_tasks = {
            path: partial(df.hint("rebalance").write.parquet, path)
            for path, df in dfs_by_path.items()
        }
        run_concurrently(self.spark, write_tasks)
        self._manifest.publish(loads=[compacted_load.entry()])

    @property
    def _loads(self) -> list[dict]:
        return self._manifest.content.get("loads", [])

    @property
    def _logs(self) -> list[str]:
        return [
            f"{self._folder_of(load)}/log" for load in self._loads if load["logged"]
        ]

    @property
    def _columns(self) -> dict[str, list[str]]:
        return self._manifest.content.get("columns", {})

    @property
    def _indexes(self) -> dict[str, str]:
        return {
            name: self._folder / path
            for name, path in self._manifest.content.get("history_hashes", {}).items()
        }

    def _folder_of(self, load: dict) -> str:
        return self._folder / load.get("folder", f"loads/{load['id']}")

    def _history(self, name: str) -> list[str]:
        relative_path = f"{escape_name(name)}.parquet"
        return [self._base / relative_path] if self._base.has(relative_path) else []

    def _history_hashes(self, name: str, columns: Sequence[str]) -> DataFrame:
        history_df = self._scan(_raw_schema(columns), self._history(name))
        return history_df.selectExpr(
            f"{row_hash(map(quoted, sanitize_column_names(columns)))} AS _row_hash"
        )

    def _appended(self, name: str) -> list[str]:
        return [
            f"{self._folder_of(load)}/tables/{escape_name(name)}"
            for load in self._loads
            if name in load["tables"]
        ]

    def _scan(self, schema: str | StructType, paths: Sequence[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _newest_timestamp(self) -> datetime | None:
        if self._loads:
            return datetime.fromisoformat(self._loads[-1]["loaded_at"])
        history_paths = [
            path for name in (*FEEDS, "load_log") for path in self._history(name)
        ]
        timestamps_df = self._scan(
            "_loaded_at timestamp_ntz, loaded_at timestamp_ntz", history_paths
        )
        return (
            timestamps_df.selectExpr("max(coalesce(_loaded_at, loaded_at))").first()[0]
            if history_paths
            else None
        )


def _raw_schema(columns: Sequence[str]) -> StructType:
    schema = StructType()
    for name in (
        "_row_hash",
        *sanitize_column_names(columns),
        "_load_id",
        "_source_file",
    ):
        schema.add(name, "string")
    return schema.add("_loaded_at", "timestamp_ntz")


@dataclass
class Load:
    """A single load and its output directory. Its writes are not visible to readers until ``RawStore.commit``."""

    load_id: str
    loaded_at: datetime
    folder: str
    tables: set[str] = field(default_factory=set)
    logged: bool = False
    history_hashes: dict[str, str] = field(default_factory=dict)

    @property
    def _timestamp(self) -> str:
        return f"TIMESTAMP_NTZ {literal(self.loaded_at.isoformat(sep=' '))}"

    def entry(self) -> dict:
        """Return the manifest entry for this load."""
        return {
            "id": self.load_id,
            "loaded_at": self.loaded_at.isoformat(),
            "tables": sorted(self.tables),
            "logged": self.logged,
        }

    def with_lineage(self, df: DataFrame) -> DataFrame:
        """Add this load's ID and timestamp to rows that already have a hash, payload and ``_source_file``."""
        return df.selectExpr(
            "* EXCEPT (_source_file)",
            f"{literal(self.load_id)} AS _load_id",
            "_source_file",
            f"{self._timestamp} AS _loaded_at",
        )

    def append_rows(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table's new rows with lineage columns and return a DataFrame backed by the written files."""
        written_df = write_and_reopen(
            self.with_lineage(df), f"{self.folder}/tables/{escape_name(table)}"
        )
        self.tables.add(table)
        return written_df

    def append_log(self, files_df: DataFrame) -> None:
        """Write one load log entry per file."""
        files_df.selectExpr(
            f"{literal(self.load_id)} AS load_id",
            "dataset_id",
            "table_name",
            "file_name",
            "file_sha256",
            "rows_in_file",
            "rows_inserted",
            "status",
            f"{self._timestamp} AS loaded_at",
        ).write.parquet(f"{self.folder}/log")
        self.logged = True
