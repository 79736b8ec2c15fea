"""Read raw export files on the executors, reporting bad files without failing the job.

Spark's built-in Parquet reader is unsuitable: it fails on missing paths and nanosecond timestamps,
reads missing columns as nulls, and silently drops corrupt data under ``ignoreCorruptFiles``.
Instead, each task opens its files with Arrow and casts them to the fixed message schema.

The readers return messages plus ``error_code`` and ``error_detail``. A file or split that yields
no messages is represented by a single status row (a *notice*) with a null ``row_index``.
"""

import errno
import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.tasks import num_shuffle_partitions
from bedwave.schemas import ERRORS, EXPORT_NAMES, INBOX, MESSAGES, Schema, to_ddl

# Target number of messages per split. Files read by path are split at row group boundaries.
PART_ROWS = 250_000

# Backoff delay before each retry after a transient storage error.
RETRY_SECONDS = (1, 5, 25)

_PASSING_ERRNOS = (
    errno.EAGAIN,
    errno.ECONNRESET,
    errno.EIO,
    errno.ESTALE,
    errno.ETIMEDOUT,
)
_BATCH_ROWS = 10_000
_ID_COLUMNS = ("wave_id", "channel_id", "csn")
_READ = {**MESSAGES, **ERRORS}
_CHECKED = {**ERRORS, "n_messages": "bigint", "bad_columns": "array<string>"}
_PARTS = {"file_path": "string", "first_row": "bigint", "row_groups": "array<int>"}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}

# Exceptions Arrow raises on corrupt data. Out-of-memory errors are excluded and fail the task.
_DAMAGE = (
    OSError,
    ValueError,
    LookupError,
    OverflowError,
    TypeError,
    NotImplementedError,
)


def _to_arrow_schema(schema: Schema) -> pa.Schema:
    return pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )


_READ_ARROW = _to_arrow_schema(_READ)


def _open_bytes(content: pa.BinaryScalar) -> pa.NativeFile:
    if not content.is_valid:
        raise FileNotFoundError("the file vanished before it was read")
    return pa.BufferReader(content.as_buffer())


def open_path(path: str) -> pa.NativeFile:
    """Open a file on a mounted drive, or at a URI such as ``s3://`` or ``hdfs://``."""
    filesystem, fs_path = (
        fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
    )
    return filesystem.open_input_file(fs_path)


def _is_transient_error(error: Exception) -> bool:
    """Detect retryable storage errors. Object stores set no errno, so match on the message."""
    object_store_match = re.search(
        "AWS Error (?!ACCESS_DENIED)|google::cloud|Azure Error", str(error)
    )
    return isinstance(error, OSError) and (
        error.errno in _PASSING_ERRNOS or bool(object_store_match)
    )


def _skip_rows(
    n_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch) > n_rows:
            yield batch[n_rows:]
        n_rows = max(n_rows - len(batch), 0)


def _has_supported_type(schema: pa.Schema, column: str) -> bool:
    field_indices = schema.get_all_field_indices(EXPORT_NAMES[column])
    if len(field_indices) != 1:
        return False
    data_type = schema.field(field_indices[0]).type
    if pa.types.is_dictionary(data_type):
        data_type = data_type.value_type
    if MESSAGES[column] == "timestamp_ntz":
        return pa.types.is_timestamp(data_type)
    is_string = data_type in (pa.string(), pa.large_string(), pa.string_view())
    return is_string or (column in _ID_COLUMNS and pa.types.is_integer(data_type))


def _cast_array(values: pa.Array, kind: pa.DataType) -> pa.Array:
    """Cast integers to strings, and timestamps to timezone-naive UTC floored to microseconds."""
    if values.type == kind:
        return values
    if pa.types.is_timestamp(values.type) and values.type.unit == "ns":
        values = pc.floor_temporal(values.cast(pa.timestamp("ns")), unit="microsecond")
    return values.cast(kind)


@dataclass
class _ExportReader:
    """Reader for a file or a subset of its row groups that tracks progress and errors."""

    file_path: str
    open: Callable[[], pa.NativeFile]
    first_row: int = 0
    row_groups: list[int] | None = None
    n_messages: int = 0
    bad_columns: list[str] = field(default_factory=list)
    error_code: str | None = None
    error_detail: str | None = None

    def messages(self) -> Iterator[pa.RecordBatch]:
        """Yield message batches until the first error, which is recorded instead of raised.

        Transient errors are retried by reopening the file and resuming after the last row read.
        """
        for retry_delay in (*RETRY_SECONDS, None):
            try:
                with self.open() as source:
                    yield from self._read(
                        pq.ParquetFile(source, page_checksum_verification=True)
                    )
            except _DAMAGE as error:
                if retry_delay is not None and _is_transient_error(error):
                    time.sleep(retry_delay)
                    continue
                is_missing = isinstance(error, (FileNotFoundError, NotADirectoryError))
                self.error_code = "missing_file" if is_missing else "unreadable"
                self.error_detail = str(error).strip()
            return

    def _read(self, parquet: pq.ParquetFile) -> Iterator[pa.RecordBatch]:
        schema = parquet.schema_arrow
        footer = parquet.metadata
        self.bad_columns = sorted(
            name
            for column, name in EXPORT_NAMES.items()
            if not _has_supported_type(schema, column)
        )
        row_groups = self.row_groups or list(range(footer.num_row_groups))
        batches = (
            parquet.iter_batches(_BATCH_ROWS, row_groups, use_threads=False)
            if row_groups
            else ()
        )
        # Corruption takes precedence over schema errors, so read the rows even with a bad schema.
        for batch in _skip_rows(self.n_messages, batches):
            batch.validate(full=True)
            if not self.bad_columns:
                yield self._as_messages(batch)
            self.n_messages += len(batch)
        if self.n_messages != sum(
            footer.row_group(group).num_rows for group in row_groups
        ):
            raise OSError(
                "the file holds another number of rows than its footer states"
            )
        if self.bad_columns:
            self.error_code = "bad_schema"
            self.error_detail = "absent or wrongly typed: " + ", ".join(
                self.bad_columns
            )

    def _as_messages(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        start = self.first_row + self.n_messages
        key_columns = [
            pa.repeat(self.file_path, len(batch)),
            pa.arange(start, start + len(batch)),
        ]
        data_columns = [
            _cast_array(batch[name], _ARROW_TYPES[MESSAGES[column]])
            for column, name in EXPORT_NAMES.items()
        ]
        error_columns = [pa.nulls(len(batch), pa.string())] * 2
        return pa.record_batch(
            key_columns + data_columns + error_columns, schema=_READ_ARROW
        )

    def findings(self, schema: Schema) -> dict:
        return {name: getattr(self, name) for name in schema}

    def notice(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([self.findings(ERRORS)], _READ_ARROW)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize the fixed cost of each transfer to Spark."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_inbox_exports(files: pa.RecordBatch) -> Iterator[_ExportReader]:
    for path, content in zip(files["file_path"], files["file_bytes"]):
        yield _ExportReader(path.as_py(), partial(_open_bytes, content))


def _validate_inbox_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for files in batches:
        results = []
        for reader in _iter_inbox_exports(files):
            for _ in reader.messages():
                pass
            results.append(reader.findings(_CHECKED))
        yield pa.RecordBatch.from_pylist(results, _to_arrow_schema(_CHECKED))


def _read_inbox_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for files in batches:
        for reader in _iter_inbox_exports(files):
            messages = list(reader.messages())
            yield from (
                messages if messages and not reader.error_code else [reader.notice()]
            )


def _plan_file_splits(
    batches: Iterable[pa.RecordBatch], part_rows: int
) -> Iterator[pa.RecordBatch]:
    for files in batches:
        splits = []
        for path in files["file_path"].to_pylist():
            try:
                with open_path(path) as source:
                    footer = pq.read_metadata(source)
                row_counts = [
                    footer.row_group(n).num_rows for n in range(footer.num_row_groups)
                ]
            except _DAMAGE:
                row_counts = (
                    []
                )  # Fall back to a single split; its reader reports the error.
            splits.append({"file_path": path, "first_row": 0, "row_groups": []})
            row_offset = 0
            for group, n_rows in enumerate(row_counts):
                if row_offset - splits[-1]["first_row"] >= part_rows:
                    splits.append(
                        {"file_path": path, "first_row": row_offset, "row_groups": []}
                    )
                splits[-1]["row_groups"].append(group)
                row_offset += n_rows
        yield pa.RecordBatch.from_pylist(splits, _to_arrow_schema(_PARTS))


def _read_file_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for splits in batches:
        for split in splits.to_pylist():
            reader = _ExportReader(open=partial(open_path, split["file_path"]), **split)
            yield from reader.messages()
            if reader.error_code or not reader.n_messages:
                yield reader.notice()


def check_inbox(inbox: DataFrame) -> DataFrame:
    """Return each file's ``file_status``, ``n_messages``, ``bad_columns`` and any error."""
    results = inbox.select(*INBOX).mapInArrow(_validate_inbox_batches, to_ddl(_CHECKED))
    is_readable = F.col("error_code").isNull() | (F.col("error_code") == "bad_schema")
    success_status = F.when(F.col("n_messages") == 0, "no_rows").otherwise("ok")
    return results.select(
        *ERRORS,
        F.coalesce("error_code", success_status).alias("file_status"),
        F.when(is_readable, F.col("n_messages")).alias("n_messages"),
        F.when(is_readable, F.col("bad_columns")).alias("bad_columns"),
    )


def read_inbox(inbox: DataFrame) -> DataFrame:
    """Read messages from binary file contents. A bad file yields only its status row."""
    files = inbox.select(*INBOX)
    return files.mapInArrow(
        lambda batches: _coalesce_batches(_read_inbox_batches(batches)), to_ddl(_READ)
    )


def read_messages(files: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Read messages from the paths in ``file_path``, which must be accessible to all executors.

    Paths are never collected to the driver, and a large file's row groups are split across tasks.
    A partially corrupt file therefore yields some messages in addition to its status row.
    """
    n_partitions = num_shuffle_partitions(files)
    paths = (
        files.select("file_path")
        .dropna()
        .repartition(n_partitions, "file_path")
        .distinct()
    )
    splits = paths.mapInArrow(
        lambda batches: _plan_file_splits(batches, part_rows), to_ddl(_PARTS)
    )
    return splits.repartition(n_partitions, "file_path", "first_row").mapInArrow(
        lambda batches: _coalesce_batches(_read_file_splits(batches)), to_ddl(_READ)
    )
