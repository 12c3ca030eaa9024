"""Maintain a table of the latest version per key through incremental upserts, without rescanning the history."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from railtally.functions.expressions import is_one_of
from railtally.functions.parsing import as_month
from railtally.jobs.load import get_new_rows
from railtally.operators.relational import (
    aggregate,
    with_columns,
    union_all,
    with_sort_hash,
)
from railtally.operators.repeats import split_duplicate_candidates
from railtally.runtime import broadcast_if_small, checkpoint, run_concurrently
from railtally.schemas import VERSION_ORDER, Feed
from railtally.sources.published import MonthlyTable, month_partition_expr
from railtally.sources.store import RawStore

# A month partition is compacted once its delta rows exceed this fraction of its base rows.
REWRITE_FRACTION = 0.25

# The table versions in which a key was first inserted and last merged.
MERGE_COLUMNS = ("_inserted_in", "_merged_in")

_MONTH = as_month("date")
_MERGE_AGGREGATES = {
    "versions_seen": "sum(versions_seen)",
    "_inserted_in": "min(_inserted_in)",
    "_merged_in": "max(_merged_in)",
}


def count_rows_by_month(raw_df: DataFrame) -> dict[str, int]:
    """Count raw rows per month partition. The result has one row per month, so it is safe to collect."""
    return dict(
        raw_df.selectExpr(f"{month_partition_expr(_MONTH)} AS month")
        .groupBy("month")
        .count()
        .collect()
    )


def _filter_by_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    return df.filter(is_one_of(month_partition_expr(_MONTH), sorted(months)))


class CurrentVersions:
    """Merge-on-read table of the latest raw row and ``versions_seen`` for each key, partitioned by month.

    Even a small batch of revisions can affect every partition, so batches are stored as deltas and applied at read
    time. A partition is compacted only when its deltas exceed ``rewrite_share`` of its base rows. This keeps write
    volume proportional to the incoming data, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        rewrite_share: float = REWRITE_FRACTION,
    ) -> None:
        self.table = MonthlyTable(spark, path)
        self._keys = keys
        self._rewrite_share = rewrite_share

    def merge(self, raw_df: DataFrame, **metadata) -> None:
        """Upsert raw rows atomically. The result does not depend on arrival order."""
        changes_df = self._as_changes(raw_df)
        if not self.table.version:
            # The initial load writes every partition, so skip the scan for affected months.
            written_partitions = self._rewrite(changes_df)
            self.table.publish(
                written_partitions,
                changes_df.schema,
                month_rows=self.table.row_counts(written_partitions),
                deltas={},
                **metadata,
            )
            return

        incoming_counts = Counter(count_rows_by_month(raw_df))
        base_counts, deltas, written_partitions = (
            self.table.notes.get("month_rows", {}),
            self._deltas(),
            {},
        )
        pending_counts = sum(deltas.values(), incoming_counts)
        months_to_compact = {
            month
            for month, count in pending_counts.items()
            if count > self._rewrite_share * base_counts.get(month, 0)
        }
        if months_to_compact:
            written_partitions = self._rewrite(
                _filter_by_months(changes_df, months_to_compact), months_to_compact
            )
            base_counts, deltas = base_counts | self.table.row_counts(
                written_partitions
            ), self._deltas(pending_counts.keys() - months_to_compact)

        if new_delta_counts := Counter(
            {
                month: count
                for month, count in incoming_counts.items()
                if month not in months_to_compact
            }
        ):
            # Merge in recent deltas of the same or a smaller size tier to keep the number of deltas logarithmic.
            delta_dfs = [_filter_by_months(changes_df, new_delta_counts)]
            while (
                deltas
                and [*deltas.values()][-1].total().bit_length()
                <= new_delta_counts.total().bit_length()
            ):
                delta_dir, counts = deltas.popitem()
                delta_dfs.append(
                    _filter_by_months(self.table.read_delta(delta_dir), counts)
                )
                new_delta_counts += counts
            deltas[self.table.write_delta(self._combine(union_all(delta_dfs)))] = (
                new_delta_counts
            )
        self.table.publish(
            written_partitions,
            changes_df.schema,
            month_rows=base_counts,
            deltas=deltas,
            **metadata,
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally limited to the given month partitions."""
        base_df, *delta_dfs = self._stored_parts(months) or [self.table.read()]
        if not delta_dfs:
            return base_df
        pending_df = union_all(delta_dfs)
        row_count = sum(counts.total() for counts in self._deltas(months).values())
        unchanged_df, changed_df = (
            self._by_keys_of(base_df, pending_df, row_count, how)
            for how in ("left_anti", "left_semi")
        )
        return unchanged_df.unionByName(
            self._combine(changed_df.unionByName(pending_df))
        )

    def effect_of(self, raw_df: DataFrame) -> DataFrame:
        """Preview a merge as a changelog of the affected keys: current rows with ``sign`` -1, merged rows with 1."""
        changes_df = self._as_changes(raw_df)
        if not self.table.version:
            return with_columns(self._combine(changes_df), sign="1L")
        month_counts = count_rows_by_month(raw_df)
        matched_df = self._by_keys_of(
            union_all(self._stored_parts(month_counts)),
            raw_df,
            sum(month_counts.values()),
            "left_semi",
        )
        before_df = checkpoint(self._combine(matched_df))
        return with_columns(before_df, sign="-1L").unionByName(
            with_columns(self._combine(before_df.unionByName(changes_df)), sign="1L")
        )

    def _rewrite(
        self, changes_df: DataFrame, months: Collection[str] | None = None
    ) -> dict[str, str]:
        """Rewrite the given month partitions (all by default), applying their deltas and the incoming changes.

        Only rows with duplicate keys are merged. Unaffected base rows are copied without a shuffle.
        """
        base_df, *delta_dfs = self._stored_parts(months) or [changes_df.limit(0)]
        tagged_df = with_columns(
            union_all([changes_df, *delta_dfs]), _settled="false"
        ).unionByName(with_columns(base_df, _settled="true"))
        unique_df, candidates_df = split_duplicate_candidates(tagged_df, self._keys)
        inserted_df, unchanged_df = (
            unique_df.filter(predicate).drop("_settled")
            for predicate in ("NOT _settled", "_settled")
        )
        return self.table.write_months(
            inserted_df.unionByName(self._combine(candidates_df.drop("_settled"))),
            _MONTH,
            unchanged_df,
        )

    def _as_changes(self, raw_df: DataFrame) -> DataFrame:
        next_version = f"{self.table.version + 1}L"
        return with_columns(
            raw_df,
            versions_seen="1L",
            _inserted_in=next_version,
            _merged_in=next_version,
        )

    def _deltas(self, months: Collection[str] | None = None) -> dict[str, Counter]:
        """Map each delta directory, oldest first, to its pending row counts for the given months."""
        pending_by_delta = {
            delta_dir: Counter(
                {
                    month: count
                    for month, count in counts.items()
                    if months is None or month in months
                }
            )
            for delta_dir, counts in self.table.notes.get("deltas", {}).items()
        }
        return {
            delta_dir: counts
            for delta_dir, counts in pending_by_delta.items()
            if counts
        }

    def _stored_parts(self, months: Collection[str] | None) -> list[DataFrame]:
        """Return the base DataFrame followed by each delta for the months, or an empty list if there is no table."""
        delta_dfs = (
            _filter_by_months(self.table.read_delta(delta_dir), counts)
            for delta_dir, counts in self._deltas(months).items()
        )
        return [self.table.read(months), *delta_dfs] if self.table.version else []

    def _by_keys_of(
        self, stored_df: DataFrame, changes_df: DataFrame, row_count: int, how: str
    ) -> DataFrame:
        # Hash collisions are harmless: an unchanged row goes through the merge path but is not modified.
        key_hash = f"xxhash64({', '.join(self._keys)})"
        changed_keys_df = broadcast_if_small(
            changes_df.selectExpr(f"{key_hash} AS _changed").distinct(), row_count
        )
        return stored_df.join(changed_keys_df, expr(f"{key_hash} = _changed"), how)

    def _combine(self, candidates_df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key, using an aggregate so hot keys are reduced before the shuffle."""
        top_level_columns = (*self._keys, *_MERGE_AGGREGATES)
        value_columns = [
            column
            for column in candidates_df.columns
            if column not in (*top_level_columns, *VERSION_ORDER)
        ]
        latest_expr = f"max(struct({', '.join([*VERSION_ORDER, *value_columns])}))"
        aggregated_df = aggregate(
            *with_sort_hash(candidates_df, self._keys),
            newest=latest_expr,
            **_MERGE_AGGREGATES,
        )
        return aggregated_df.selectExpr(
            *(
                name if name in top_level_columns else f"newest.{name}"
                for name in candidates_df.columns
            )
        )


def upsert_snapshots(
    table_dir: str, files_df: DataFrame, store: RawStore, feed: Feed
) -> DataFrame:
    """Upsert snapshot rows that have not yet been loaded into the store into a current-versions table.

    A missing table is initialized from the store's current versions. Returns the merged table with the ``action``
    applied to each key: 'inserted', 'updated' or 'unchanged'. The store is not modified.
    """
    raw_df = store.raw(feed)
    current_versions = CurrentVersions(store.spark, table_dir, feed.key)

    def find_new_rows() -> DataFrame:
        new_rows_df = store.begin_load().with_lineage(
            get_new_rows(files_df, store, feed)
        )
        return checkpoint(new_rows_df.to(raw_df.schema))

    steps = {"new rows": find_new_rows}
    if not current_versions.table.version:
        steps["first state"] = lambda: current_versions.merge(raw_df)
    current_versions.merge(run_concurrently(store.spark, steps)["new rows"])

    latest_version = current_versions.table.version
    action_expr = f"CASE {latest_version} WHEN _inserted_in THEN 'inserted' WHEN _merged_in THEN 'updated' ELSE 'unchanged' END"
    return current_versions.read().selectExpr(
        "_row_hash", *feed.payload, "_source_file", f"{action_expr} AS action"
    )
