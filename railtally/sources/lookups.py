"""Read and write manually maintained lookup tables as CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup table with an explicit schema, failing on a header or type mismatch.

    Unquoted empty fields are read as null, and quoted empty fields as empty strings.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    # With the default nullValue (an empty string), Spark would read both quoted and unquoted empty fields as null.
    return reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST", nullValue="\0"
    )


def write_lookup(lookup_df: DataFrame, path: str) -> None:
    """Export a lookup table to a new directory for editing, as CSV that round-trips through ``read_lookup``."""
    lookup_df.write.options(**_CSV_OPTIONS).csv(path)
