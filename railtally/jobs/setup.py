"""Set up a new store."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from railtally.schemas import CAUSE_KEYS, FEEDS, LOOKUP_SCHEMAS, SHARE_COLUMNS
from railtally.sources.files import Folder
from railtally.sources.store import RawStore


def set_up_store(spark: SparkSession, store_dir: str) -> RawStore:
    """Create the six empty raw tables and a CSV template for each lookup, preserving any that already exist.

    The delay cause lookup is seeded with its six causes; only their labels need to be filled in.
    """
    folder = Folder(spark, store_dir)
    causes = [
        f"{key},{share},,,{order}"
        for order, (key, share) in enumerate(
            zip(CAUSE_KEYS, SHARE_COLUMNS, strict=True), 1
        )
    ]
    for name, schema in LOOKUP_SCHEMAS.items():
        if not (folder.has(f"{name}.csv") or folder.has(f"{name}.parquet")):
            lines = [
                ",".join(StructType.fromDDL(schema).names),
                *(causes if name == "delay_causes" else []),
            ]
            folder.create_text(f"{name}.csv", "\n".join(lines) + "\n")
    store = RawStore(spark, store_dir)
    store.declare(*FEEDS.values())
    return store
