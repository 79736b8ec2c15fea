"""Crash-safe, incrementally written Parquet tables with atomic batch commits.

Each batch attempt writes to its own directories, then commits all its tables atomically with a
single empty marker file. Readers follow the commit markers, so partial output is never visible and
no renames or deletes are needed. A store supports one writer at a time::

    STORE/_committed/00000003/00000003-5f2c9a1e
    STORE/TABLE/00000003-5f2c9a1e/part-*.parquet

Every eighth batch also compacts the previous seven, every 64th the previous 63, and so on. Reads
therefore open few directories regardless of the store's age, and write amplification stays low.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedwave.schemas import Schema
from bedwave.sources.localities import Locality
from bedwave.sources.storage import Location
from bedwave.sources.tables import read_parquet

MERGE_EVERY = 8

# Above this many distinct localities, a read skips the locality filter and scans the full table.
_MOST_LOCALITIES = 2000


@dataclass(frozen=True)
class Table:
    """Definition of a table in a batch store.

    Tables without keys are append-only. Keyed tables are upserted: a batch's rows replace all
    earlier rows with the same key, and only the changes are written. The optional locality is a
    clustering expression that must be derived from the keys. Files are sorted by it to enable data
    skipping with Parquet statistics.
    """

    name: str
    schema: Schema
    keys: tuple[str, ...] = ()
    locality: Locality | None = None

    @property
    def stored_schema(self) -> Schema:
        meta_columns = {
            "written_in": "bigint",
            "is_removed": "boolean",
            "locality": "bigint",
        }
        return {**self.schema, **meta_columns}


def _compaction_span(count: int) -> int:
    """Return the number of batches compacted into the last of ``count`` batches, itself included."""
    span = 1
    while count % (span * MERGE_EVERY) == 0:
        span *= MERGE_EVERY
    return span


def _get_latest_rows(table: Table, changes: DataFrame) -> DataFrame:
    if not table.keys:
        return changes
    key_window = Window.partitionBy(*table.keys).orderBy(
        F.desc("written_in"), "is_removed"
    )
    return (
        changes.withColumn("age", F.rank().over(key_window))
        .filter("age = 1")
        .drop("age")
    )


class BatchStore:
    """A set of tables under one root directory, committed together in batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _markers(self, batch_id: int) -> str:
        return f"{self.path}/_committed/{batch_id:08d}"

    def _published(self, batch_id: int) -> str | None:
        return next(iter(Location(self.spark, self._markers(batch_id)).names()), None)

    def count(self) -> int:
        """Count the committed batches, using exponential search to avoid listing them all."""
        upper = 1
        while self._published(upper):
            upper *= 2
        return bisect_left(
            range(upper), True, upper // 2, key=lambda n: not self._published(n)
        )

    def read(
        self, table: Table, count: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of its first ``count`` batches (default: all committed batches).

        ``near`` is a data-skipping hint: rows outside its localities may be omitted.
        """
        paths = self.folders(table, 0, self.count() if count is None else count)
        return self.current(table, paths, near)

    def current(
        self, table: Table, paths: list[str], near: DataFrame | None
    ) -> DataFrame:
        """Read the given directories, excluding rows superseded or deleted within them."""
        changes = read_parquet(self.spark, table.stored_schema, *paths)
        if near is not None and paths:
            values = (
                near.select(table.locality())
                .distinct()
                .limit(_MOST_LOCALITIES + 1)
                .collect()
            )
            if len(values) <= _MOST_LOCALITIES:
                in_list = ", ".join(f"{locality}L" for (locality,) in values) or "NULL"
                changes = changes.filter(f"locality IN ({in_list})")
        return (
            _get_latest_rows(table, changes)
            .filter("NOT is_removed")
            .select(*table.schema)
        )

    def folders(self, table: Table, first: int, count: int) -> list[str]:
        """Return the minimal list of directories covering the batches in ``[first, count)``."""
        paths = []
        while count > first:
            paths.append(self.folder(table, self._published(count - 1)))
            count -= _compaction_span(count)
        return paths

    def folder(self, table: Table, batch_name: str) -> str:
        return f"{self.path}/{table.name}/{batch_name}"

    @contextmanager
    def new_batch(self) -> Iterator["Batch"]:
        """Yield the next batch and commit it if the block exits without an exception."""
        batch = Batch(self, self.count())
        yield batch
        if self._published(batch.number):
            raise RuntimeError(f"another job wrote to {self.path} during this batch")
        Location(
            self.spark, f"{self._markers(batch.number)}/{batch.name}"
        ).make_marker()


class Batch:
    """An uncommitted batch. It must write each table of its store exactly once."""

    def __init__(self, store: BatchStore, batch_id: int):
        self.store = store
        self.number = batch_id
        self.name = f"{batch_id:08d}-{uuid.uuid4().hex[:8]}"

    def before(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table snapshot preceding this batch. See :meth:`BatchStore.read`."""
        return self.store.read(table, self.number, near)

    def after(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table including this batch's uncommitted writes."""
        prev_paths = self.store.folders(table, 0, self._first_taken_in)
        return self.store.current(
            table, [self.store.folder(table, self.name), *prev_paths], near
        )

    @property
    def _first_taken_in(self) -> int:
        return self.number + 1 - _compaction_span(self.number + 1)

    def write(
        self, table: Table, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Write ``df`` to the table and return its rows read back from storage.

        In a keyed table, existing rows whose keys appear in ``replacing`` are deleted even if
        ``df`` has no rows for those keys.
        """
        spark = self.store.spark
        batch_dir = self.store.folder(table, self.name)
        changes = df.select(*table.schema, F.lit(False).alias("is_removed"))
        if replacing is not None:
            tombstones = replacing.select(*table.keys, F.lit(True).alias("is_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        locality = table.locality() if table.locality else F.lit(0)
        changes = changes.withColumns(
            {
                "written_in": F.lit(self.number).cast("bigint"),
                "locality": locality.cast("bigint"),
            }
        )
        if to_compact := self.store.folders(table, self._first_taken_in, self.number):
            merged = changes.unionByName(
                read_parquet(spark, table.stored_schema, *to_compact)
            )
            changes = (
                _get_latest_rows(table, merged)
                if table.keys
                else merged.hint("rebalance")
            )
        if table.locality:
            changes = changes.sortWithinPartitions("locality")
        changes.write.parquet(batch_dir)
        written = read_parquet(spark, table.stored_schema, batch_dir)
        return written.filter(f"written_in = {self.number} AND NOT is_removed").select(
            *table.schema
        )
