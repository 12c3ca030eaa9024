"""Exact deduplication using a cuckoo filter index that supports inserts and deletes.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. A text's key is
the first 60 bits of its SHA-256, and determines its bucket. Only keys are shuffled to a bucket's filter. A miss proves
that the text is new; a hit is verified against the content stored in the bucket under that key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, xxhash64

from railtally.llm.cuckoo import CuckooFilter, FilterOverflow
from railtally.llm.frames import (
    BatchIterator,
    select_id_and_text,
    filter_kept_documents,
    map_batches,
    map_groups,
    materialize,
    write_table,
)
from railtally.llm.words import lengths_to_offsets, split_batches
from railtally.runtime import broadcast_if_small, get_shuffle_partitions
from railtally.sources.files import Folder, Manifest

KEYS_PER_BUCKET = 1_000_000
INITIAL_CAPACITY = 1024

# Matches runs of whitespace other than a single space.
_UNUSUAL_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
_FILTER_SCHEMA = "bucket long, slots binary"
_ENTRY_SCHEMA = "key long, content string, keep_id long, group_size long"

# Updates a filter with the given keys, and returns a hit mask if it checks membership.
_FilterUpdate = Callable[[CuckooFilter, np.ndarray], np.ndarray | None]


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key`` for each row.

    The row with the smallest id in each duplicate group is kept. Null text is treated as empty, and long texts are
    compared in full. Null ids sort last. Identical rows are all counted, but only one is kept. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = _distinct_texts(docs, id_col, text_col)
    buckets = max(
        get_shuffle_partitions(docs.sparkSession), texts.count() // KEYS_PER_BUCKET
    )
    return Insertion(DigestIndex.empty(docs.sparkSession, buckets), texts).verdicts()


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their columns."""
    return filter_kept_documents(
        docs, exact_duplicates(docs, id_col, text_col), id_col, text_col
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index of a corpus's current texts (``entries``), with one cuckoo filter of their keys per bucket (``filters``).

    The index is immutable. Choose ``buckets`` so that each bucket holds about a million texts.
    """

    filters: DataFrame
    entries: DataFrame
    buckets: int

    @classmethod
    def empty(cls, spark: SparkSession, buckets: int) -> DigestIndex:
        return cls(
            spark.createDataFrame([], _FILTER_SCHEMA).limit(0),
            spark.createDataFrame([], _ENTRY_SCHEMA).limit(0),
            buckets,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> DigestIndex:
        folder = Folder(spark, path)
        filters, entries = (
            spark.read.parquet(folder / name) for name in ("filters", "entries")
        )
        return cls(filters, entries, Manifest(folder).content["buckets"])

    def save(self, path: str) -> None:
        """Write the index to a new folder, with entries clustered by bucket and sorted by key."""
        folder = Folder(self.entries.sparkSession, path)
        bucket = col("key") % self.buckets
        write_table(self.filters, folder / "filters")
        write_table(
            self.entries.repartition(bucket).sortWithinPartitions(bucket, "key"),
            folder / "entries",
        )
        Manifest(folder).publish(buckets=self.buckets)

    def insert(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> Insertion:
        """Deduplicate a batch against the index and against itself. Already indexed texts retain their ``keep_id``."""
        return Insertion(self, _distinct_texts(docs, id_col, text_col))

    def delete(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DigestIndex:
        """Return an index without the texts in ``docs``, which count as new if reinserted. Unknown texts are ignored."""
        texts = _distinct_texts(docs, id_col, text_col)
        keys = broadcast_if_small(texts.select("key"))
        matched_entries = materialize(
            self.entries.join(keys, "key", "left_semi"), "touched"
        )
        retained_entries = matched_entries.join(texts, ["key", "content"], "left_anti")
        deleted_keys = matched_entries.select("key").subtract(
            retained_entries.select("key")
        )
        filters = self.changed_filters(deleted_keys, CuckooFilter.remove).select(
            "bucket", "slots"
        )
        return replace(
            self,
            filters=filters,
            entries=self.entries.join(keys, "key", "left_anti").unionByName(
                retained_entries
            ),
        )

    def changed_filters(self, keys: DataFrame, update_fn: _FilterUpdate) -> DataFrame:
        """Return each bucket's updated ``slots``, the keys that were ``hits``, and the hits that were ``never_added``.

        Stored keys are read only for buckets whose filter overflows, to rebuild it with a larger capacity.
        """

        def assign_buckets(df: DataFrame, is_stored: bool) -> DataFrame:
            return df.selectExpr(
                f"key % {self.buckets} AS bucket", "key", f"{is_stored} AS is_stored"
            )

        def apply_update(rows: DataFrame) -> DataFrame:
            schema = f"{_FILTER_SCHEMA}, hits array<long>, never_added array<long>"
            buckets = map_groups(
                rows,
                ["bucket"],
                self.buckets,
                lambda rows: _update_bucket_filter(rows, update_fn),
                schema,
            )
            return materialize(buckets, "filters")

        inputs = assign_buckets(keys, is_stored=False).unionByName(
            self.filters, allowMissingColumns=True
        )
        updated = apply_update(inputs)
        overflowed = updated.filter("slots IS NULL").select("bucket")
        if not (n_overflowed := overflowed.count()):
            return updated
        inputs = inputs.unionByName(
            assign_buckets(self.entries, is_stored=True), allowMissingColumns=True
        )
        resized = apply_update(
            inputs.join(
                broadcast_if_small(overflowed, n_overflowed), "bucket", "left_semi"
            )
        )
        return updated.filter("slots IS NOT NULL").unionByName(resized)


class Insertion:
    """A batch that has been checked against the filters, with its hits verified by content."""

    def __init__(self, index: DigestIndex, texts: DataFrame) -> None:
        self._before = index
        self._filters = index.changed_filters(
            texts.select("key"), CuckooFilter.add_unseen
        )
        self._hits = broadcast_if_small(
            self._filters.selectExpr("explode(hits) AS key")
        )
        texts = texts.selectExpr(
            "*", "members[0].doc_id AS keep_id", "bigint(size(members)) AS group_size"
        )
        self._new, self._suspects = (
            texts.join(self._hits, "key", how) for how in ("left_anti", "left_semi")
        )

        existing_entries = index.entries.join(self._hits, "key", "left_semi")
        precedence_expr = "struct(row IS NOT NULL AS is_new, keep_id IS NULL AS lacks_id, keep_id, row)"
        groups = (
            self._suspects.unionByName(existing_entries, allowMissingColumns=True)
            .groupBy("key", "content")
            .agg(
                expr(f"min({precedence_expr}) AS first"),
                expr("sum(group_size) AS group_size"),
            )
            .selectExpr(
                "key", "content", "first.keep_id", "group_size", "first.row AS kept_row"
            )
        )
        # Materialize the groups so that their join uses a plain shuffle, where Spark can split skewed partitions.
        self._groups = materialize(groups, "copies")

    def verdicts(self) -> DataFrame:
        """Return one result per input row; see ``exact_duplicates``. ``group_size`` includes earlier batches."""
        verified = self._suspects.drop("keep_id", "group_size").join(
            self._groups, ["key", "content"]
        )
        return (
            verified.unionByName(self._new.withColumn("kept_row", col("row")))
            .selectExpr("*", "posexplode(members) AS (place, member)")
            .selectExpr(
                "member.doc_id",
                "keep_id",
                "group_size",
                "place = 0 AND row <=> kept_row AS kept",
                "text_sha256",
                "member.text_key",
            )
        )

    def index(self) -> DigestIndex:
        """Return the index with the batch merged in, adding fingerprints for keys that were false positives."""
        old_entries = self._before.entries
        skipped_keys = broadcast_if_small(
            self._filters.selectExpr("explode(never_added) AS key")
        )
        false_positives = materialize(
            skipped_keys.subtract(
                old_entries.select("key").join(skipped_keys, "key", "left_semi")
            ),
            "false-hits",
        )
        entries = old_entries.join(self._hits, "key", "left_anti")
        entries = entries.unionByName(
            self._groups.select(old_entries.columns)
        ).unionByName(self._new.select(old_entries.columns))
        entries_in_filters = entries.join(
            broadcast_if_small(false_positives), "key", "left_anti"
        )
        partial_index = replace(
            self._before,
            filters=self._filters.select("bucket", "slots"),
            entries=entries_in_filters,
        )
        filters = partial_index.changed_filters(
            false_positives, CuckooFilter.add
        ).select("bucket", "slots")
        return replace(self._before, filters=filters, entries=entries)


def _distinct_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Normalise texts and deduplicate them within each record batch, so that frequent texts do not skew a bucket."""
    rows = select_id_and_text(docs, id_col, text_col).select(
        "doc_id",
        xxhash64("text").alias("text_key"),
        regexp_replace("text", _UNUSUAL_SPACE, " ").alias("text"),
    )
    texts = map_batches(
        rows,
        _group_duplicates,
        "content string, members array<struct<doc_id: long, text_key: long>>",
    )
    texts = texts.selectExpr(
        "*", "sha2(content, 256) AS text_sha256", "monotonically_increasing_id() AS row"
    )
    return materialize(
        texts.selectExpr("*", "bigint(conv(left(text_sha256, 15), 16, 10)) AS key"),
        "texts",
    )


def _group_duplicates(batches: BatchIterator) -> BatchIterator:
    for batch in split_batches(batches, max_bytes=8 * 1024**2, max_rows=1 << 16):
        encoded = batch["text"].dictionary_encode()
        order = pc.sort_indices(
            pa.table({"text": encoded.indices, "id": batch["doc_id"]}),
            [("text", "ascending"), ("id", "ascending")],
        )
        members = batch.select(["doc_id", "text_key"]).to_struct_array().take(order)
        offsets = lengths_to_offsets(np.bincount(encoded.indices.to_numpy())).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "content": encoded.dictionary,
                "members": pa.ListArray.from_arrays(offsets, members),
            }
        )


def _update_bucket_filter(rows: pa.Table, update_fn: _FilterUpdate) -> pa.Table:
    """Update one bucket's filter. ``slots`` is null if it overflows and ``rows`` lacks the stored keys to rebuild it."""
    keys = rows["key"].filter(pc.invert(rows["is_stored"])).to_numpy()
    stored_keys = np.unique(rows["key"].filter(rows["is_stored"]).to_numpy())
    serialized = rows["slots"].drop_null().to_pylist()
    cuckoo_filter = (
        CuckooFilter.from_bytes(serialized[0])
        if serialized
        else CuckooFilter.with_capacity(INITIAL_CAPACITY)
    )
    can_resize = len(stored_keys) == len(cuckoo_filter)
    keys_to_restore = stored_keys[:0]
    slots = is_hit = None
    while slots is None:
        try:
            cuckoo_filter.add(keys_to_restore)
            is_hit, slots = update_fn(cuckoo_filter, keys), cuckoo_filter.to_bytes()
        except FilterOverflow:
            if not can_resize:
                break
            capacity = max(2 * cuckoo_filter.capacity, len(stored_keys) + len(keys))
            cuckoo_filter, keys_to_restore = (
                CuckooFilter.with_capacity(capacity),
                stored_keys,
            )
    is_hit = np.zeros(len(keys), bool) if is_hit is None else is_hit
    return pa.table(
        {
            "bucket": rows["bucket"][:1],
            "slots": pa.array([slots], pa.binary()),
            "hits": pa.array([np.unique(keys[is_hit])], pa.list_(pa.int64())),
            "never_added": pa.array(
                [np.setdiff1d(keys[is_hit], keys[~is_hit])], pa.list_(pa.int64())
            ),
        }
    )
