"""Tables published at fixed paths, so that any Parquet reader sees only the latest release.

Layout::

    <folder>/<table>/                       the current release's files only
    <folder>/_drafts/<build>/<table>/       drafts that are blocked from release or awaiting validation
    <folder>/_replaced/<table>/<number>/    previous releases, retained for rollback

A release takes two renames. If a job is interrupted between them, ``restore`` rolls back to the previous release.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from railtally.runtime import get_table_codec, write_and_reopen
from railtally.sources.files import Folder


class ReleaseStore:
    """Manages a directory's released tables and the drafts of one build. ``build`` defaults to a new build ID."""

    def __init__(
        self, spark: SparkSession, path: str, build: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.build = build or uuid.uuid4().hex[:12]
        self._drafts = f"_drafts/{self.build}"

    def has(self, name: str) -> bool:
        return self._folder.has(name)

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(f"Nothing is released at {self._folder / name}.")
        return self._spark.read.parquet(self._folder / name)

    def read_as_built(self, name: str) -> DataFrame:
        """Read this build's unreleased draft if it exists, otherwise the current release."""
        draft_path = f"{self._drafts}/{name}"
        return self.read(draft_path if self.has(draft_path) else name)

    def draft(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a draft hidden from the table's readers, and return a DataFrame backed by its files."""
        return write_and_reopen(
            df,
            self._folder / f"{self._drafts}/{name}",
            codec=get_table_codec(self._spark),
        )

    def release(self, name: str, draft_df: DataFrame) -> DataFrame:
        """Promote a draft to the current release and return a DataFrame backed by the released files."""
        if self.has(name):
            version = int(self._folder.last_name(f"_replaced/{name}/*") or 0) + 1
            self._folder.move(name, f"_replaced/{name}/{version:010d}")
        try:
            self._folder.move(f"{self._drafts}/{name}", name)
        finally:
            self.restore(name)
        return self._spark.read.schema(draft_df.schema).parquet(self._folder / name)

    def restore(self, name: str) -> None:
        """Restore the most recently replaced release if the table's directory is missing."""
        if not self.has(name) and (
            version := self._folder.last_name(f"_replaced/{name}/*")
        ):
            self._folder.move(f"_replaced/{name}/{version}", name)
