"""Parse and validate a message's comma-separated samples using only Spark built-in functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported sample data types, with the bit width of each signed integer type.
INTEGER_BITS = {"int": 64, "int8": 8, "int16": 16, "int32": 32, "int64": 64}
FLOAT_TYPES = ("float", "float32", "float64")
MIXED_TYPE = "float"

_SPACE = r"\p{IsWhite_Space}"
_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMBER = rf"(?:({_DECIMAL}|[+-]?(?i:inf|infinity))|[+-]?((?i:nan)))"
_PADDED_NUMBER_OR_INVALID = rf"{_SPACE}*+{_NUMBER}{_SPACE}*+(?![^,])|[^,]+"
_NON_DECIMAL_CHARACTER = r"[^0123456789.,+ -]"


def parse_samples(text: Column) -> Column:
    """Parse the text into an array of doubles, with null for each non-numeric token.

    Spark's cast is exact on plain digits, but it accepts ``1d`` and ``0x1p3`` and rejects ``-nan``
    and Unicode padding. In the rare case that the text has other characters, it is sanitized first:
    numbers are trimmed and invalid tokens are replaced with empty strings.
    """
    sanitized = F.regexp_replace(text, _PADDED_NUMBER_OR_INVALID, "$1$2")
    normalized = F.when(text.rlike(_NON_DECIMAL_CHARACTER), sanitized).otherwise(text)
    return F.split(normalized, ",").try_cast("array<double>")


def tokens(text: Column) -> Column:
    """Split the text on commas and trim Unicode whitespace, keeping empty tokens."""
    padding = rf"\A{_SPACE}+|{_SPACE}+\z"
    return F.transform(
        F.split(text, ","), lambda token: F.regexp_replace(token, padding, "")
    )


def token_count(text: Column) -> Column:
    """Count the tokens without splitting the text. Returns 0 for null text."""
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return F.coalesce(comma_count + 1, F.lit(0)).cast("bigint")


def is_known_type(data_type: Column) -> Column:
    """Check whether the data type is a supported sample type. Returns false for null."""
    return F.coalesce(data_type.isin(*INTEGER_BITS, *FLOAT_TYPES), F.lit(False))


def has_non_numeric_token(samples: Column) -> Column:
    """Check whether any token failed to parse as a number."""
    # When the value is absent, ``array_contains`` returns null if and only if the array contains a
    # null. Unlike ``exists``, it supports whole-stage code generation.
    is_clean = samples.isNull() | ~F.array_contains(samples, math.nan)
    return F.when(is_clean, False).otherwise(F.get(F.sort_array(samples), 0).isNull())


def is_numeric(samples: Column) -> Column:
    """Check whether the array is non-empty and contains only finite numbers."""
    is_finite = (F.array_min(samples) > -math.inf) & (F.array_max(samples) < math.inf)
    return F.coalesce(is_finite & ~F.array_contains(samples, math.nan), F.lit(False))


def _integer_limit(data_type: Column) -> Column:
    """Return the exclusive upper bound of an integer type, or null for other types."""
    limits = ", ".join(
        f"'{name}', {2 ** (bits - 1)}BD" for name, bits in INTEGER_BITS.items()
    )
    return F.try_element_at(F.expr(f"map({limits})"), data_type)


def first_invalid_position(text: Column, data_type: Column) -> Column:
    """Return the zero-based index of the first token invalid for the type, or null if none is.

    Unknown types are treated as float.
    """
    limit = _integer_limit(data_type)

    def is_valid_token(token: Column) -> Column:
        value = token.try_cast("decimal(38, 0)")
        is_valid_int = (
            token.rlike(rf"\A{_INTEGER}\z") & (value >= -limit) & (value < limit)
        )
        is_valid = F.when(limit.isNull(), token.rlike(rf"\A{_NUMBER}\z")).otherwise(
            is_valid_int
        )
        return F.coalesce(is_valid, F.lit(False))

    return (
        F.nullifzero(F.array_position(F.transform(tokens(text), is_valid_token), False))
        - 1
    )


def violates_integer_type(text: Column, samples: Column, data_type: Column) -> Column:
    """Check whether an integer type is declared and any number in the text is invalid for it.

    The parsed samples are enough to validate almost every message. Per-token validation only runs
    when a sample reaches the bounds of the type's range, where a double may have lost precision.
    """
    limit = _integer_limit(data_type).cast("double")
    has_float_notation = text.contains(".") | text.contains("e") | text.contains("E")
    return (
        F.when(text.isNull() | limit.isNull(), False)
        .when(has_float_notation, True)
        .when((F.array_min(samples) > -limit) & (F.array_max(samples) < limit), False)
        .otherwise(first_invalid_position(text, data_type).isNotNull())
    )


def channel_number(channel_id: Column) -> Column:
    """Parse the channel id as a 32-bit integer without trimming it. Returns null if invalid."""
    return F.when(channel_id.rlike(rf"\A{_INTEGER}\z"), channel_id.try_cast("int"))
