"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import io
import pickle
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    first,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from railtally.llm.files import create_file
from railtally.runtime import (
    broadcast_if_small,
    new_scratch_path,
    get_shuffle_partitions,
)

BatchIterator = Iterator[pa.RecordBatch]
Model = TypeVar("Model")

# Rows can be whole documents, so use small row groups and check the page size often.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 4,
}

_shipped_to = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it need not be installed there."""
    if spark.sparkContext in _shipped_to:
        return
    zip_buffer = io.BytesIO()
    pending = [("railtally", resources.files("railtally"))]
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    uri = f"{new_scratch_path(spark, 'railtally')}.zip"
    with create_file(uri) as file:
        file.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _shipped_to.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[BatchIterator], BatchIterator], schema: str
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow``, shipping this package to the executors first."""

    def process_partition(batches: BatchIterator) -> BatchIterator:
        yield from function(batches)
        # The Python worker is reused, and its next task may need this memory for NumPy instead.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], groups: int, function: Callable, schema: str
) -> DataFrame:
    """Apply ``function`` with ``applyInArrow`` to approximately ``groups`` groups of bounded size.

    The partition count is explicit because each group is expensive to process, regardless of its shuffle size.
    """
    ship_package(df.sparkSession)
    return (
        df.repartition(task_count(df.sparkSession, groups), *keys)
        .groupBy(*keys)
        .applyInArrow(function, schema)
    )


def task_count(spark: SparkSession, work_units: int) -> int:
    """Return the number of tasks to use for ``work_units`` units of about one second each."""
    return max(1, min(2 * work_units, get_shuffle_partitions(spark)), work_units // 32)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, truncating lineage and making generated ids stable."""
    path = new_scratch_path(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    df.write.options(**_PARQUET_OPTIONS).parquet(path)


def text_of(docs: DataFrame, text_col: str) -> Column:
    return coalesce(docs[text_col].cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so that input columns cannot collide with internal ones."""
    return docs.select(
        docs[id_col].cast("long").alias("doc_id"), text_of(docs, text_col).alias("text")
    )


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Filter ``docs`` to the rows kept by ``decisions``, which has ``doc_id``, ``text_key`` and ``kept`` for each row.

    ``text_key`` is the ``xxhash64`` of the text, and distinguishes rows with duplicate or null ids. At most one row is
    kept per id and text. Texts are shuffled only if the list of dropped rows is too large to broadcast.
    """
    per_document = decisions.groupBy("doc_id", "text_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected = materialize(per_document.filter("NOT kept OR n > 1"), "dropped")
    n_affected, n_duplicated = affected.selectExpr("count(*)", "count_if(kept)").first()

    def join_docs(doc_keys: DataFrame, n_keys: int, how: str) -> DataFrame:
        same_id = docs[id_col].cast("long").eqNullSafe(doc_keys["doc_id"])
        same_text = xxhash64(text_of(docs, text_col)) == doc_keys["text_key"]
        return docs.join(broadcast_if_small(doc_keys, n_keys), same_id & same_text, how)

    unaffected = join_docs(affected, n_affected, "left_anti")
    if not n_duplicated:
        return unaffected
    duplicates = join_docs(affected.filter("kept"), n_duplicated, "left_semi")
    duplicate_groups = duplicates.groupBy(
        docs[id_col].alias("id"), text_of(docs, text_col).alias("text")
    )
    return unaffected.union(
        duplicate_groups.agg(first(struct("*")).alias("row")).select("row.*")
    )


def sample_by_hash(
    df: DataFrame, hash_col: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest ``hash_col``, a 64-bit hash, in ascending order.

    A plain top-k would collect ``sample_size`` rows per partition, so prefilter with a cutoff based on ``total_rows``.
    """
    fraction = min((1.5 * sample_size + 100) / max(total_rows, 1), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(sample_size)
    )


def labelled_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a reproducible random training sample of whole texts and their ``label``, within the row and byte limits.

    Both DataFrames must have ``doc_id``, and ``labels`` must have one row per id. Only the ids are shuffled.
    """
    matched_labels = materialize(
        labels.join(texts.select("doc_id"), "doc_id", "left_semi"), "labelled"
    )
    sampled_labels = sample_by_hash(
        matched_labels, xxhash64("doc_id"), max_rows, matched_labels.count()
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    sample = materialize(
        sample.withColumn("bytes", octet_length("text")).filter(
            col("bytes") <= max_bytes
        ),
        "sample",
    )
    # The unpartitioned window is safe because it processes at most ``max_rows`` narrow rows.
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(xxhash64("doc_id"), "doc_id"))
    ids_within_limit = sample.select("doc_id", cumulative_bytes.alias("so_far")).filter(
        col("so_far") <= max_bytes
    )
    return sample.join(broadcast(ids_within_limit), "doc_id", "left_semi").drop("bytes")


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Array, pa.Array], Model]
) -> Model:
    """Run ``fit(texts, labels)`` on a ``labelled_sample`` in one task, so that the driver collects only the model."""

    def train(batches: BatchIterator) -> BatchIterator:
        rows = pa.concat_batches(batches).sort_by("doc_id")
        yield pa.record_batch(
            {"model": [pickle.dumps(fit(rows["text"], rows["label"]))]}
        )

    if sample.isEmpty():
        return fit(pa.array([], pa.string()), pa.array([]))
    ((pickled_model,),) = map_batches(
        sample.repartition(1), train, "model binary"
    ).collect()
    return pickle.loads(pickled_model)
