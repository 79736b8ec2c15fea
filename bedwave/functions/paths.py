"""Column expressions for parsing and rewriting export file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day, with any amount of zero padding.
_DATED_NAME_PATTERN = (
    r"\A0*([1-9][0-9]{0,3})-0*([0-9]{1,2})-0*([0-9]{1,2})(?:[.]parquet)?\z"
)


def file_date(path: Column) -> Column:
    """Parse the date from the path's last three dash-separated fields; null if invalid."""
    suffix = F.substring_index(path, "-", -3)
    # Spark's date cast requires a year of four to seven digits. Non-matching suffixes become null.
    return F.regexp_replace(
        suffix, f"{_DATED_NAME_PATTERN}|(?s).+", "000$1-$2-$3"
    ).try_cast("date")


def local_path(path: Column, drive_prefix: str, mount_point: str) -> Column:
    """Replace the first ``drive_prefix`` with ``mount_point`` and normalize to forward slashes."""
    position = F.instr(path, drive_prefix)
    mounted_path = F.overlay(path, F.lit(mount_point), position, len(drive_prefix))
    return F.replace(
        F.when(position > 0, mounted_path).otherwise(path), F.lit("\\"), F.lit("/")
    )


def base_name(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)
