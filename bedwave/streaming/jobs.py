"""Shared streaming infrastructure: file sources, checkpoint recovery and result storage.

No job sets a watermark. Monitors resend messages and clocks drift by hours, and late data must
still be processed. Job state is therefore kept on disk, in RocksDB or in the job's own tables. Only
the names of previously seen files stay in memory, at a few hundred bytes each.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from bedwave.schemas import Schema, to_ddl
from bedwave.sources.storage import Location, literal_path
from bedwave.sources.store import Batch, BatchStore, Table

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = 64 * 2**30

# By default Spark ignores files a week older than the newest. This effectively disables the limit.
_MAX_FILE_AGE = "1000000d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store while a query starts. Session settings take precedence."""
    with _QUERY_START_LOCK:
        unset_keys = [key for key in _ROCKSDB_CONF if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_CONF[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _build_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def _uri_to_file_path(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\Afile:(//)?", "").alias("file_path")


def read_parquet_stream(
    spark: SparkSession, schema: Schema, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` in size-limited micro-batches."""
    return (
        _build_stream_reader(spark, batch_bytes)
        .schema(to_ddl(schema))
        .parquet(literal_path(folder))
    )


def watch_exports(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the ``file_path`` of each raw export that lands under ``folder``.

    Files must appear atomically, for example by being renamed to end in ``.parquet``. Spark emits
    no row for zero-byte files; :meth:`StreamJob.claimed_files` includes them.
    """
    reader = (
        _build_stream_reader(spark, batch_bytes)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files = reader.load(literal_path(folder), pathGlobFilter="*.parquet")
    return files.select(_uri_to_file_path(F.col("path")))


class StreamJob(ABC):
    """A job that keeps its checkpoint and tables in one directory and resumes there on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        """Build the writer for the input streams without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far. Safe to call while the job is running."""

    def claimed_files(self, batch_id: int) -> DataFrame:
        """Return the files that the first source's checkpoint log assigns to a running batch."""
        log_dir = f"{self.folder}/progress/sources/0"
        # Log entry IDs normally match batch IDs, but can run ahead after an interrupted run.
        entries = (
            [f"{log_dir}/{n}", f"{log_dir}/{n}.compact"] for n in count(batch_id)
        )
        found = (
            [path for path in pair if Location(self.spark, path).exists()]
            for pair in entries
        )
        paths = [literal_path(path) for pair in takewhile(bool, found) for path in pair]
        files = self.spark.read.schema("path string, batchId bigint").json(paths)
        decoded_uri = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
        return files.filter(F.col("batchId") >= batch_id).select(
            _uri_to_file_path(decoded_uri)
        )

    def start(self, *inputs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*inputs).trigger(**trigger)
        with _use_rocksdb_state_store(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/progress")


class BatchStoreJob(StreamJob):
    """A job that commits each micro-batch exactly once, as one batch of a :class:`BatchStore`.

    By default it upserts the updated rows of a streaming aggregation into ``table``.
    """

    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = BatchStore(spark, f"{folder}/tables")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    def apply(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write the changes from one micro-batch of prepared rows."""
        batch.write(self.table, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(self.table)

    def writer(self, *inputs: DataFrame) -> DataStreamWriter:
        return (
            self.prepare(*inputs)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_once)
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        n_committed = self.store.count()
        if batch_id == n_committed:
            with self.store.new_batch() as batch:
                self.apply(batch_df, batch)
        elif batch_id == n_committed - 1:
            # Already committed before a restart. Spark must still run the batch to save its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the progress and the tables in {self.folder} don't match"
            )
