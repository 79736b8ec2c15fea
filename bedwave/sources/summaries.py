"""Readers for the summary and error files of previous runs, in the current or legacy schema."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.functions.times import from_micros, interval_micros
from bedwave.schemas import ERRORS, SUMMARY, Schema
from bedwave.sources.storage import literal_path
from bedwave.sources.tables import read_parquet, read_binary_files

# Legacy names of summary columns, where they differ from the current names.
LEGACY_SUMMARY_NAMES = {
    "start_time": ("start time",),
    "end_time": ("end time",),
    "icp_time_us": ("icp time",),
    "device_attribute": ("device attribute",),
    "wave_label": ("wavelabel",),
    "device_id": ("device id",),
    "point_of_care": ("point of care",),
    "channel_ids": ("channel ids",),
    "channel_means": ("channel means",),
    "channel_medians": ("channel medians",),
    "channel_mins": ("channel mins",),
    "channel_maxs": ("channel maxs",),
    "channel_rows": ("channel rows",),
    "verdict": ("include/exclude",),
    "file_path": ("file",),
}

# Legacy names of error columns. Legacy files have no error code column.
LEGACY_ERROR_NAMES = {"file_path": ("file",), "error_detail": ("error", "err")}


def _group_paths_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[Schema, list[str]]]:
    """Group paths by file schema so that each distinct schema needs only one scan."""
    paths_by_schema = defaultdict(list)
    for path in paths:
        paths_by_schema[tuple(spark.read.parquet(literal_path(path)).dtypes)].append(
            path
        )
    return [(dict(dtypes), group) for dtypes, group in paths_by_schema.items()]


def _validate_required_columns(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` if a non-empty part file lacks a column. Executors read the footers."""

    @F.arrow_udf("array<string>")
    def read_columns(footers: pa.Array) -> pa.Array:
        parts = (
            pq.ParquetFile(pa.BufferReader(footer.as_buffer())) for footer in footers
        )
        names = [
            part.schema_arrow.names if part.metadata.num_rows else columns
            for part in parts
        ]
        return pa.array(names, pa.list_(pa.string()))

    # A Parquet file ends with its footer, the footer's little-endian length, and four magic bytes.
    length_hex = " || ".join(
        f"hex(substr(content, {offset}, 1))" for offset in (-5, -6, -7, -8)
    )
    footer = F.expr(f"substr(content, -8 - int(conv({length_hex}, 16, 10)))")
    missing = F.explode(
        F.array_except(F.lit(list(columns)), read_columns(footer))
    ).alias("column")
    is_partition_key = F.expr("contains(path, '/' || column || '=')")
    violations = (
        read_binary_files(spark, *paths)
        .select("path", missing)
        .filter(~is_partition_key)
    )
    if violation := violations.agg(F.min(F.struct("path", "column"))).first()[0]:
        raise ValueError(f"{violation.path} lacks the column {violation.column}")


def _normalize_time_column(name: str, dtype: str) -> Column:
    """Convert intervals to microseconds and zoned timestamps to UTC wall-clock time."""
    if dtype.startswith("interval"):
        return interval_micros(name)
    return from_micros(F.unix_micros(name)) if dtype == "timestamp" else F.col(name)


def _read_by_name(
    spark: SparkSession,
    paths: Sequence[str],
    schema: Schema,
    aliases: Mapping[str, tuple[str, ...]],
    defaults: Mapping[str, str],
) -> DataFrame:
    """Read the paths, validate required columns and conform the data to the declared schema.

    Validation is needed because Spark reads a declared column missing from a file as nulls. Legacy
    files used inferred types, so their IDs may be numeric and their timestamps timezone-aware.
    """
    dfs = [read_parquet(spark, schema)]
    for file_schema, group in _group_paths_by_schema(spark, paths):
        projection, required_columns = [], []
        for column, dtype in schema.items():
            matches = [
                name
                for name in (column, *aliases.get(column, ()))
                if name in file_schema
            ]
            if matches:
                value = _normalize_time_column(
                    f"`{matches[0]}`", file_schema[matches[0]]
                )
                required_columns.append(matches[0])
            elif column in defaults:
                value = F.lit(defaults[column])
            else:
                raise ValueError(f"{group[0]} lacks the column {column}")
            projection.append(value.cast(dtype).alias(column))
        _validate_required_columns(spark, group, required_columns)
        dfs.append(read_parquet(spark, file_schema, *group).select(projection))
    return reduce(DataFrame.union, dfs)


def read_summary(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union summary tables, resolving columns by current or legacy name.

    The ICP time may be stored as integer microseconds, a microsecond duration or an interval.

    Raises:
        ValueError: if a table or any of its part files is missing a column.
    """
    return _read_by_name(spark, paths, SUMMARY, LEGACY_SUMMARY_NAMES, defaults={})


def read_errors(spark: SparkSession, *paths: str) -> DataFrame:
    """Read and union error tables. A missing ``error_code`` column defaults to ``unreadable``."""
    return _read_by_name(
        spark, paths, ERRORS, LEGACY_ERROR_NAMES, {"error_code": "unreadable"}
    )
