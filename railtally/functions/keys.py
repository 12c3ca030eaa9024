"""Hash keys. They depend only on the row, so any task can compute them without a lookup."""

from __future__ import annotations

from collections.abc import Iterable

# Placeholder for a null part of a surrogate key. Keys already used by dashboards depend on this exact string.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: str) -> str:
    """Return the MD5 of the parts joined by '-'. ('A-B', 'C') and ('A', 'B-C') collide; build tests report this."""
    part_exprs = ", ".join(
        f"coalesce(string({part}), '{NULL_KEY_PART}')" for part in parts
    )
    return f"md5(concat_ws('-', {part_exprs}))"


def binary_key(key: str) -> str:
    """Encode a string key as binary without collisions. This halves the shuffle size of a hex MD5 digest.

    Other strings are padded beyond the 16 bytes of a digest, and nulls are preserved.
    """
    is_digest = f"octet_length({key}) = 32 AND lower(hex(unhex({key}))) = {key}"
    return f"IF({is_digest}, unhex({key}), binary(concat({key}, space(17))))"


def row_hash(columns: Iterable[str]) -> str:
    """Return the MD5 of string columns, serialized unambiguously as '<bytes>:<text>', or '-' for null."""
    encoded_values = ", ".join(
        f"coalesce(concat(string(octet_length({column})), ':', {column}), '-')"
        for column in columns
    )
    return f"md5(concat({encoded_values}))"


def file_digest(content: str = "content") -> str:
    """Return the SHA-256 digest of a file's bytes."""
    return f"sha2(binary({content}), 256)"


def source_file(dataset_id: str = "dataset_id", file_name: str = "file_name") -> str:
    """Build the source file identifier stored on raw rows: '<dataset_id>/<file_name>'."""
    return f"concat({dataset_id}, '/', {file_name})"


def dataset_of(source: str = "_source_file") -> str:
    """Extract the dataset id from a raw row's source file identifier."""
    return f"substring_index({source}, '/', 1)"
