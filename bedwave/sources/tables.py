"""Parquet table I/O. Reads always use an explicit schema."""

import re
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.schemas import TABLES, Schema, to_ddl
from bedwave.sources.storage import Location, literal_path, get_input_paths

# Matches the entries that a complete or partial Spark write leaves in its output directory.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"_temporary|[.]?_SUCCESS([.]crc)?|[.]?part-.*|\w+=.*"
)

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_PARTITIONED_WRITE_LOCK = threading.RLock()


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet files or directories. Return an empty DataFrame if no paths are given."""
    if not paths:
        null_columns = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items()
        ]
        return spark.range(0).select(null_columns).limit(0)
    return spark.read.schema(to_ddl(schema)).parquet(*map(literal_path, paths))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir`` by its name in :data:`bedwave.schemas.TABLES`."""
    return read_parquet(spark, TABLES[name], table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def _to_dir_prefix(location: Location) -> str:
    return location.absolute().rstrip("/") + "/"


def validate_no_overlap(spark: SparkSession, target: str, paths: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``target`` equals, contains or is nested under any of ``paths``."""
    target_prefix = _to_dir_prefix(Location(spark, target))
    for path in paths:
        path_prefix = _to_dir_prefix(Location(spark, path))
        if path_prefix.startswith(target_prefix) or target_prefix.startswith(
            path_prefix
        ):
            raise ValueError(f"writing to {target} would damage {path}")


def read_binary_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read the ``path``, ``length`` and ``content`` of all non-hidden files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(map(literal_path, paths)))


def _contains_only_part_files(spark: SparkSession, target: str) -> bool:
    location = Location(spark, target)
    if not location.is_folder():
        return True
    if not all(_SPARK_OUTPUT_PATTERN.fullmatch(name) for name in location.names()):
        return False
    return (
        read_binary_files(spark, target)
        .filter(~F.col("path").rlike("/part-[^/]*$"))
        .isEmpty()
    )


def validate_overwrite_targets(
    targets: Sequence[str], *inputs: DataFrame | None
) -> None:
    """Raise ``ValueError`` unless overwriting the targets would delete only previous output.

    A target must not overlap any input files or be a directory containing non-Spark output.
    """
    for df in (df for df in inputs if df is not None):
        spark = df.sparkSession
        for target in (
            target for target in targets if Location(spark, target).exists()
        ):
            validate_no_overlap(spark, target, get_input_paths(df))
            if not _contains_only_part_files(spark, target):
                raise ValueError(
                    f"writing to {target} would damage files that are not a table"
                )


@contextmanager
def split_unsorted(spark: SparkSession, n_folders: int) -> Iterator[None]:
    """Temporarily enable concurrent file writers for a write with few partition directories.

    By default each task first sorts its rows by partition, which buffers its entire input split.
    """
    with _PARTITIONED_WRITE_LOCK:
        previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
        # Spark falls back to sorting as soon as the number of open writers reaches the limit.
        spark.conf.set(_MAX_WRITERS_KEY, n_folders + 1)
        try:
            yield
        finally:
            spark.conf.set(_MAX_WRITERS_KEY, previous_limit)


def write_table(
    rows: DataFrame, target: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``target`` and return it read back from storage.

    Rejects a target that ``rows`` reads from, since Spark would delete it before reading it.
    """
    validate_overwrite_targets([target], rows)
    rows.write.parquet(target, mode="overwrite", partitionBy=partition_by)
    return read_parquet(rows.sparkSession, dict(rows.dtypes), target)
