"""The landing folder: one folder for each dataset, holding its exports as ``<YYYY-MM-DD>.csv``."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from railtally.operators.relational import create_local_df
from railtally.runtime import (
    broadcast_if_small,
    limit_listing_tasks,
    get_shuffle_partitions,
)
from railtally.sources.files import UNSAFE_NAME_PATTERN, Folder
from railtally.sources.large_files import LARGE_FILE_BYTES

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_URI = "_metadata.file_path"
_HIDDEN_PATH_PATTERN = r"/[._]|\._COPYING_\Z"
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"^s3a://": "s3://", "^file:/+": "file:///"}


def _parse_uri_names(uri_expr: str) -> list[str]:
    """Return SQL expressions that extract the dataset ID and file name from a file URI.

    Each is decoded twice: once for URI encoding and once for the escaping applied by ``write_landing``. The values
    come from the file listing, so filtering on them lets Spark prune files without opening them.
    """

    def url_decode(expr: str) -> str:
        return f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"

    segments = {
        "dataset_id": f"split_part({uri_expr}, '/', -2)",
        "file_name": f"split_part({uri_expr}, '/', -1)",
    }
    return [
        f"{url_decode(url_decode(segment))} AS {name}"
        for name, segment in segments.items()
    ]


def _with_content(scan_df: DataFrame) -> DataFrame:
    return scan_df.selectExpr(*_parse_uri_names(_URI), "content")


def _with_content_or_uri(scan_df: DataFrame, large_bytes: int) -> DataFrame:
    # Hadoop leaves non-ASCII characters unescaped, but Arrow requires them to be percent-encoded.
    uri_expr = f"url_encode({_URI})"
    for safe_char in "/:@%":
        uri_expr = f"replace({uri_expr}, '{quote(safe_char, safe='')}', '{safe_char}')"
    for hadoop_pattern, arrow_scheme in _ARROW_SCHEMES.items():
        uri_expr = f"regexp_replace({uri_expr}, '{hadoop_pattern}', '{arrow_scheme}')"
    large_df = scan_df.filter(f"length > {large_bytes}").selectExpr(
        *_parse_uri_names(_URI),
        f"struct({uri_expr} AS uri, length AS size) AS large_file",
    )
    return _with_content(scan_df.filter(f"length <= {large_bytes}")).unionByName(
        large_df, allowMissingColumns=True
    )


def _scan(spark: SparkSession, landing_dir: str, pattern: str) -> DataFrame:
    limit_listing_tasks(spark)
    return spark.read.load(
        landing_dir,
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )


def _to_arrow_uri(folder: Folder) -> str:
    uri = quote(folder.uri, safe=":/@")
    for hadoop_pattern, arrow_scheme in _ARROW_SCHEMES.items():
        uri = re.sub(hadoop_pattern, arrow_scheme, uri)
    return uri


def _expand_braces(pattern: str) -> list[str]:
    """Expand a Hadoop glob pattern into equivalent ``fnmatch`` patterns."""
    if not (match := re.search(r"\{([^{}]*)\}", pattern)):
        return [pattern.replace("[^", "[!")]
    variants = (
        pattern[: match.start()] + option + pattern[match.end() :]
        for option in match[1].split(",")
    )
    return [expanded for variant in variants for expanded in _expand_braces(variant)]


def _expand_directories(
    listing_df: DataFrame, recursive: bool, pattern: str
) -> DataFrame:
    """Replace each directory row (a ``uri`` with a null ``size``) with the entries Spark would list in it."""
    patterns = _expand_braces(pattern)

    # These closures are self-contained, so the package does not need to be installed on the executors.
    def should_include(entry: fs.FileInfo) -> bool:
        return (
            any(fnmatchcase(entry.base_name, glob) for glob in patterns)
            if entry.is_file
            else not recursive
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for uri in batch["uri"].filter(batch["size"].is_null()).to_pylist():
                filesystem, path = fs.FileSystem.from_uri(uri)
                entries = [
                    {"uri": uri + quote(relative_path), "size": entry.size}
                    for entry in filter(
                        should_include,
                        filesystem.get_file_info(
                            fs.FileSelector(path, recursive=recursive)
                        ),
                    )
                    if not re.search(
                        _HIDDEN_PATH_PATTERN,
                        relative_path := entry.path.removeprefix(path),
                    )
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    return listing_df.select("uri", "size").mapInArrow(
        expand_batches, "uri string, size long"
    )


def list_landing(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = "*.csv",
    datasets: DataFrame | None = None,
) -> DataFrame:
    """List each file's ``dataset_id``, ``file_name``, ``uri`` and ``size`` on the executors, without opening it.

    If ``datasets`` is provided, only directories matching its ``dataset_id`` values are traversed.
    """
    root_df = create_local_df(
        spark,
        [(_to_arrow_uri(Folder(spark, landing_dir)), None)],
        "uri string, size long",
    )
    dirs_df = _expand_directories(root_df, False, pattern)
    if datasets is not None:
        dirs_df = dirs_df.selectExpr("*", *_parse_uri_names("concat(uri, '/')")).join(
            datasets, "dataset_id", "left_semi"
        )
    files_df = _expand_directories(
        dirs_df.repartition(get_shuffle_partitions(spark)), True, pattern
    )
    return files_df.selectExpr(*_parse_uri_names("uri"), "uri", "size")


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = "*.csv",
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Return one row per file, including empty files, with ``dataset_id``, ``file_name`` and binary ``content``.

    Files larger than ``large_bytes`` are not read. Their URI and size are returned in a ``large_file`` column, which
    is present only if such files exist.
    """
    scan_df = _scan(spark, landing_dir, pattern)
    has_large_files = scan_df.filter(f"length > {large_bytes}").count() > 0
    files_df = (
        _with_content_or_uri(scan_df, large_bytes)
        if has_large_files
        else _with_content(scan_df)
    )
    empty_files_df = find_empty_files(spark, landing_dir, pattern).selectExpr(
        "*", "binary('') AS content"
    )
    return files_df.unionByName(empty_files_df, allowMissingColumns=True)


def find_empty_files(
    spark: SparkSession, landing_dir: str, pattern: str = "*.csv"
) -> DataFrame:
    """Find zero-byte files without reading any content. Spark lists these files but returns no rows for them."""
    return (
        list_landing(spark, landing_dir, pattern)
        .filter("size = 0")
        .select("dataset_id", "file_name")
    )


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    batch_bytes: int,
    pattern: str = "*.csv",
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Stream the non-empty files that ``read_landing`` returns. Files are tracked by path and do not age out."""
    limit_listing_tasks(spark)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    scan_df = reader.load(
        landing_dir,
        "binaryFile",
        _FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    return _with_content_or_uri(scan_df, large_bytes)


def assign_tables(files_df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Add each file's target ``table_name``, which is null if its dataset is not registered.

    ``datasets`` must have one row per ``dataset_id``, or one row per file if it has a ``file_name`` column.
    """
    join_keys = [
        column for column in ("dataset_id", "file_name") if column in datasets.columns
    ]
    row_count, distinct_count = datasets.selectExpr(
        "count(dataset_id)", f"count(DISTINCT {', '.join(join_keys)})"
    ).first()
    if row_count > distinct_count:
        raise ValueError(
            "A dataset is registered more than once, so its files would be loaded twice."
        )
    return files_df.join(
        broadcast_if_small(datasets.select(*join_keys, "table_name"), row_count),
        join_keys,
        "left",
    )


def write_landing(files_df: DataFrame, landing_dir: str) -> None:
    """Write each row's ``content`` unchanged to ``<dataset_id>/<file_name>`` from the executors.

    Each file is written to a temporary path and then renamed, so readers never see partial files and task retries
    are idempotent. An existing export with the same name is overwritten.
    """
    folder = Folder(files_df.sparkSession, landing_dir)
    folder.create()
    root_uri = _to_arrow_uri(folder)

    # This closure is self-contained, so the package does not need to be installed on the executors.
    def write_partition(rows: Iterator[Row]) -> None:
        filesystem, root = fs.FileSystem.from_uri(root_uri)
        for *path_parts, content in rows:
            if not all(path_parts):
                raise ValueError(
                    f"A download needs a dataset and a file name, but has {path_parts}."
                )
            dataset, name = (
                re.sub(UNSAFE_NAME_PATTERN, lambda match: f"%{ord(match[0]):02X}", part)
                for part in path_parts
            )
            filesystem.create_dir(f"{root}/{dataset}")
            temp_path = f"{root}/{dataset}/_draft-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            filesystem.move(temp_path, f"{root}/{dataset}/{name}")

    files_df.selectExpr("dataset_id", "file_name", "binary(content)").foreachPartition(
        write_partition
    )
