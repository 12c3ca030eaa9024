"""Parquet tables with atomic commits: readers see either the previous version or the new one, never a partial write.

Data is never overwritten or deleted, so a job can read the table it replaces, and an interrupted job cannot corrupt it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railtally.functions.calendar import month_label
from railtally.operators.relational import with_columns, create_local_df
from railtally.runtime import session_setting, get_table_codec, write_and_reopen
from railtally.sources.files import Folder, Manifest

NULL_MONTH_PARTITION = "none"


def month_partition_expr(month_expr: str) -> str:
    """Return the SQL expression for a month's partition value: 'YYYY-MM', or 'none' for a null month."""
    return f"coalesce({month_label(month_expr)}, '{NULL_MONTH_PARTITION}')"


class _ManifestTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self._manifest = Manifest(self._folder)

    @property
    def version(self) -> int:
        """The table version, incremented on each publish; 0 if the table does not exist yet."""
        return self._manifest.number

    @property
    def notes(self) -> dict:
        """Metadata from the latest commit, such as the writer's source offset."""
        return self._manifest.content.get("notes", {})

    def _fresh_folder(self) -> str:
        return f"v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _entry(self, key: str):
        if not self.version:
            raise FileNotFoundError(f"Nothing is published at {self._folder.uri}.")
        return self._manifest.content[key]

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry("schema"))
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self._folder / folder for folder in folders)
        )


class PublishedTable(_ManifestTable):
    """A table that is fully replaced on each write."""

    @property
    def location(self) -> str:
        """The path of the current version's Parquet directory, for readers other than Spark."""
        return self._folder / self._entry("folder")

    def read(self) -> DataFrame:
        return self._scan([self._entry("folder")])

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Publish ``df`` as a new version and return a DataFrame backed by the written files."""
        folder = self._fresh_folder()
        written_df = write_and_reopen(
            df, self._folder / folder, codec=get_table_codec(self.spark)
        )
        self._manifest.publish(
            folder=folder, schema=written_df.schema.jsonValue(), notes=notes
        )
        return written_df

    @contextmanager
    def replace_with_flagged(
        self, df: DataFrame, flag_column: str
    ) -> Iterator[DataFrame]:
        """Publish the rows where ``flag_column`` is true and yield the rest, readable only inside the ``with`` block.

        Both partitions are written in a single pass over ``df``, and the flag column is dropped from both.
        """
        with self._folder.temporary_child("parts") as temp_dir:
            # Spark sorts each task's rows by partition unless the concurrent writer limit exceeds the partition count.
            with session_setting(
                self.spark, "spark.sql.maxConcurrentOutputFileWriters", "3"
            ):
                partitioned_df = write_and_reopen(
                    df, f"{temp_dir}/rows", [flag_column], get_table_codec(self.spark)
                )
            flagged_path = f"{temp_dir}/rows/{flag_column}=true"
            folder = self._fresh_folder()
            unflagged_df = partitioned_df.filter(f"{flag_column} IS NOT TRUE").drop(
                flag_column
            )
            if self._folder.has(flagged_path):
                self._folder.move(flagged_path, folder)
                self._manifest.publish(
                    folder=folder, schema=unflagged_df.schema.jsonValue(), notes={}
                )
            else:
                self.replace(unflagged_df.limit(0))
            yield unflagged_df


class MonthlyTable(_ManifestTable):
    """A table partitioned by month, where individual partitions can be replaced without rewriting the others.

    It can also hold deltas: rows that have not yet been merged into their partitions.
    """

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given month partitions, or all partitions by default."""
        paths = self._entry("months")
        return self._scan(
            [
                paths[month]
                for month in (paths if months is None else months)
                if month in paths
            ]
        )

    def read_delta(self, folder: str) -> DataFrame:
        return self._scan([folder])

    def write_delta(self, df: DataFrame) -> str:
        """Write an unpartitioned delta and return its directory name, for the caller to publish in ``notes``."""
        folder = self._fresh_folder()
        df.write.parquet(self._folder / folder, compression=get_table_codec(self.spark))
        return folder

    def write_months(
        self, df: DataFrame, month_expr: str, retained_df: DataFrame | None = None
    ) -> dict[str, str]:
        """Write ``df`` partitioned by the month of ``month_expr`` and return the partition paths for ``publish``.

        ``retained_df`` holds rows carried over from this table. They are already partitioned, so they skip the shuffle.
        """
        folder = self._fresh_folder()
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        output_df = with_columns(df, in_month=month_partition_expr(month_expr)).hint(
            "rebalance", "in_month"
        )
        if retained_df is not None:
            output_df = output_df.unionByName(
                with_columns(retained_df, in_month=month_partition_expr(month_expr))
            )
        output_df.write.partitionBy("in_month").parquet(
            self._folder / folder, compression=get_table_codec(self.spark)
        )
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self._folder.names(f"{folder}/in_month=*")
        }

    def row_counts(self, partition_paths: dict[str, str]) -> dict[str, int]:
        """Return the row count of each partition from one ``write_months`` call, using the Parquet footers."""
        if not partition_paths:
            return {}
        folder = self._folder / next(iter(partition_paths.values())).partition("/")[0]
        # Only Spark's V2 reader pushes counts down to the footers. The default reader emits a row per stored record.
        with (
            session_setting(self.spark, "spark.sql.sources.useV1SourceList", ""),
            session_setting(self.spark, "spark.sql.parquet.aggregatePushdown", "true"),
        ):
            return dict(
                self.spark.read.schema("in_month string")
                .parquet(folder)
                .groupBy("in_month")
                .count()
                .collect()
            )

    def publish(
        self, partition_paths: dict[str, str], schema: StructType, **notes
    ) -> None:
        """Commit the written partitions, replacing any existing ones for the same months."""
        months = {**self._manifest.content.get("months", {}), **partition_paths}
        self._manifest.publish(months=months, schema=schema.jsonValue(), notes=notes)

    def replace_months(self, df: DataFrame, month_expr: str, **notes) -> None:
        """Replace only the month partitions present in ``df``, like a dynamic partition overwrite."""
        self.publish(self.write_months(df, month_expr), df.schema, **notes)
