"""Read and write the manifest, a CSV with one row per label per export file."""

import csv

from pyspark.sql import DataFrame, SparkSession

from bedwave.schemas import MANIFEST, to_ddl
from bedwave.sources.storage import Location, literal_path
from bedwave.sources.tables import validate_overwrite_targets

# CSV columns, in the same order as the MANIFEST schema.
_CSV_SCHEMA = {"label": "string", "count": "bigint", "file": "string"}

# Escape quotes by doubling them (RFC 4180), because Windows paths contain backslashes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest from a CSV file or a directory of part files with the same header.

    Columns are matched by name. Empty fields are null; quoted empty fields are empty strings.
    A single file is split across tasks by line, so only directories support multiline fields.

    Raises:
        ValueError: if the header is missing ``label``, ``count`` or ``file``.
    """
    options = {
        **_CSV_OPTIONS,
        "nullValue": "\0",
        "multiLine": Location(spark, path).is_folder(),
    }
    first_line = spark.read.text(literal_path(path)).filter("value != ''").first()
    header = next(csv.reader(first_line)) if first_line else _CSV_SCHEMA
    if missing_columns := [name for name in _CSV_SCHEMA if name not in header]:
        raise ValueError(f"{path} lacks the column {missing_columns[0]}")
    schema = to_ddl(
        {name.replace("`", "``"): _CSV_SCHEMA.get(name, "string") for name in header}
    )
    csv_df = spark.read.options(**options).csv(
        literal_path(path), schema, enforceSchema=False
    )
    return csv_df.select(*_CSV_SCHEMA).toDF(*MANIFEST)


def write_manifest(manifest: DataFrame, target: str) -> None:
    """Write the manifest as CSV, overwriting ``target``."""
    validate_overwrite_targets([target], manifest)
    csv_df = manifest.select(*MANIFEST).toDF(*_CSV_SCHEMA)
    csv_df.write.options(**_CSV_OPTIONS).csv(target, mode="overwrite")
