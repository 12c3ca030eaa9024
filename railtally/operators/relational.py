"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from railtally.functions.expressions import all_of, literal, named, only_if

SORT_HASH = "_sort_hash"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Uses Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def aggregate(df: DataFrame, group_by: Sequence[str], **measures: str) -> DataFrame:
    """Return one row per group, with a column for each named aggregate expression."""
    return df.groupBy(*group_by).agg(*named(**measures))


def with_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns in one projection. Expressions read the input columns, not each other's results."""
    return df.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def with_sort_hash(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add a hash of a composite key and return the DataFrame and the hash-prefixed keys. Grouping is unchanged.

    Spark sorts on an eight-byte prefix of the first column and compares whole rows on a tie. A leading month ties on
    nearly every comparison, while a hash almost never does. The first key column only affects the low 32 bits of the
    hash, so an entity's months stay adjacent and compress well in the shuffle.
    """
    first_key, *other_keys = keys
    if not other_keys:
        return df, [first_key]
    hash_expr = f"xxhash64({', '.join(other_keys)}) ^ shiftrightunsigned(xxhash64({first_key}), 32)"
    return df.selectExpr("*", f"{hash_expr} AS {SORT_HASH}"), [SORT_HASH, *keys]


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        all_of(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter without predicate pushdown so that expensive columns are evaluated only once.

    Spark pushes a plain filter below the projection, inlining a column's full expression at every reference.
    A generator that yields zero or one row is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode({only_if(condition, 'array(true)')}) AS _kept"
    ).drop("_kept")


def with_column_no_inline(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that Spark will not inline into later filters or array lambdas."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def explode_rows(
    df: DataFrame, id_columns: Sequence[str], row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each input row into several, each defined by a mapping of new column names to expressions.

    Unlike ``unpivot``, this preserves the input partitioning, so a subsequent window needs no shuffle.
    """
    structs = (
        "struct(" + ", ".join(f"{value} AS {name}" for name, value in row.items()) + ")"
        for row in row_exprs
    )
    return df.selectExpr(*id_columns, f"inline(array({', '.join(structs)}))")


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``columns`` into rows of column name and value, including nulls."""
    return explode_rows(
        df,
        id_columns,
        ({var_name: literal(column), value_name: column} for column in columns),
    )


def lookup_with_default(
    df: DataFrame, lookup_df: DataFrame, on: str, into: str, default: str
) -> DataFrame:
    """Set ``into`` from a two-column (unique key, value) lookup, using ``default`` for missing or null values."""
    joined_df = df.join(
        lookup_df.toDF("_lookup_key", "_lookup_value"),
        expr(f"{on} = _lookup_key"),
        "left",
    )
    return with_columns(
        joined_df, **{into: f"coalesce(_lookup_value, {default})"}
    ).drop("_lookup_key", "_lookup_value")
