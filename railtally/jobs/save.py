"""Save each download as a dated file, unless its content is unchanged from the previous snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railtally.functions.expressions import only_if
from railtally.operators.relational import aggregate, with_columns
from railtally.plans.snapshots import (
    FILE,
    changed_snapshots,
    fingerprint_files,
    only_files,
)
from railtally.runtime import checkpoint
from railtally.sources.files import Folder
from railtally.sources.landing import list_landing, write_landing
from railtally.sources.large_files import fingerprint_large_files


def save_downloads(downloads: DataFrame, landing_dir: str) -> DataFrame:
    """Write the changed downloads to the landing folder, and report every download with its digest and size.

    The download before can be in this batch or in the folder. The comparison runs on digests; the content itself goes
    from its scan straight to the files. For each download, at most two stored files are opened.
    """
    spark = downloads.sparkSession
    Folder(spark, landing_dir).create()
    incoming = checkpoint(
        with_columns(
            fingerprint_files(downloads.select(*FILE, "content")), is_download="true"
        )
    )
    comparison_files = _find_comparison_files(
        incoming, list_landing(spark, landing_dir, pattern="*", datasets=incoming)
    )
    stored = with_columns(
        fingerprint_large_files(comparison_files), is_download="false"
    )
    # A download with the same name as a stored file replaces it in the dataset's snapshot history.
    history = aggregate(
        incoming.unionByName(stored).repartition("dataset_id"),
        FILE,
        file_sha256="max_by(file_sha256, is_download)",
        size_bytes="max_by(size_bytes, is_download)",
        downloaded="bool_or(is_download)",
        stored_sha256=f"max({only_if('NOT is_download', 'file_sha256')})",
    )
    outcome = checkpoint(changed_snapshots(history).filter("downloaded"))

    to_write = outcome.filter("saved AND file_sha256 IS DISTINCT FROM stored_sha256")
    write_landing(only_files(downloads, to_write), landing_dir)
    return outcome.select(*FILE, "file_sha256", "size_bytes", "saved")


def _find_comparison_files(downloads: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Return the stored files that match or immediately precede a download, based on file names only."""
    stored = landing_files.selectExpr(
        *FILE, "false AS is_download", "struct(uri, size) AS large_file"
    )
    all_files = stored.unionByName(
        downloads.select(*FILE, "is_download"), allowMissingColumns=True
    )
    history = aggregate(
        all_files.repartition("dataset_id"),
        FILE,
        wanted="bool_or(is_download)",
        large_file="max(large_file)",
    )
    history = with_columns(
        history,
        wanted="wanted OR lead(wanted) OVER (PARTITION BY dataset_id ORDER BY file_name)",
    )
    return history.filter("wanted AND large_file IS NOT NULL").select(
        *FILE, "large_file"
    )
