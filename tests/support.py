"""Test data builders and assertion helpers. All IDs and locations are synthetic."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bedwave.distributed import blocks, joins
from bedwave.domain import PRESSURE_LABEL
from bedwave.operators import channels
from bedwave.schemas import EXPORT_NAMES, MESSAGES, TABLES, Schema, to_ddl
from bedwave.sources import store

START = datetime(2025, 5, 2)
FILE = "/Volumes/ward/w-A-2025-05-02.parquet"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()
}


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def message(
    data: str | None = "10", start: float | None = 0, span: float = 1, **changes
) -> dict:
    """Build a message row for the ICP lead, with optional field overrides."""
    return {
        "file_path": FILE,
        "wave_label": PRESSURE_LABEL,
        "wave_id": "51920",
        "channel_id": "2",
        "csn": "A",
        "point_of_care": "ICU",
        "room_bed": "R1",
        "bed": "B1",
        "facility": "NORTH",
        "device_attributes": "monitor",
        "neuron_time": at(start),
        "measurement_time": at(None if start is None else start + span),
        "data_type": "float",
        "sample_data": data,
        **changes,
    }


def add_row_index(messages: Iterable[dict]) -> list[dict]:
    """Return the messages with a ``row_index`` assigned in input order."""
    return [{"row_index": index, **row} for index, row in enumerate(messages)]


def make_summary_row(**changes) -> dict:
    """Build a stored pressure summary row with a passing verdict and optional field overrides."""
    return {
        "batch_id": 1,
        "scan_mode": "parallel",
        "csn": ["A"],
        "start_time": at(0),
        "end_time": at(10),
        "icp_time_us": 5_000_000,
        "device_attribute": ["monitor"],
        "wave_label": PRESSURE_LABEL,
        "device_id": ["51920"],
        "point_of_care": ["ICU"],
        "facility": ["NORTH"],
        "room": ["R1"],
        "bed": ["B1"],
        "channel_ids": [2],
        "channel_means": [12.0],
        "channel_medians": [12.0],
        "channel_mins": [10.0],
        "channel_maxs": [14.0],
        "channel_rows": [5],
        "verdict": "pass",
        "file_path": FILE,
        **changes,
    }


def make_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in schema.items())
    )


def make_df(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_messages_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    return make_df(spark, MESSAGES, add_row_index(messages))


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_export_table(messages: list[dict]) -> pa.Table:
    """Convert messages to an Arrow table with the monitor export schema."""
    return (
        make_arrow_table(MESSAGES, messages)
        .select(list(EXPORT_NAMES))
        .rename_columns(EXPORT_NAMES)
    )


def to_parquet_bytes(table: pa.Table, **options) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink, **options)
    return sink.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(statement))


def _sort_key(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    table = _as_arrow(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def is_same(left, right) -> bool:
    """Compare values recursively, using a tolerance for floats and treating NaNs as equal."""
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(is_same, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], *columns: str
) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(result, *columns)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert is_same(
            actual_row, expected_row
        ), f"\nfound    {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same columns, types and rows."""
    result = _as_arrow(result)
    expected = _as_arrow(expected)
    assert _get_column_types(result) == _get_column_types(
        expected
    ), f"\n{_get_column_types(result)}\n{_get_column_types(expected)}"
    assert_rows(result, collect_sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def recorded_checkpoints(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Record DataFrames checkpointed in this context, since checkpointing truncates lineage."""
    df_class, recorded_dfs = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        recorded_dfs.append(df.select("*"))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", record_checkpoint)
        yield recorded_dfs


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: split keys into many blocks and slices and use non-broadcast paths."""
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k"
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, small_partition_conf):
        patch.setattr(blocks, "ROWS_PER_BLOCK", 64)
        patch.setattr(channels, "MEANS_PER_TASK", 25)
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(store, "MERGE_EVERY", 2)
        yield
