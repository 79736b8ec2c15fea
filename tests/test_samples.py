"""Tests for sample text decoding against a token-by-token Python reference implementation."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bedwave.functions.samples import (
    INTEGER_BITS,
    channel_number,
    first_invalid_position,
    is_numeric,
    token_count,
)
from bedwave.operators.messages import decode_samples, with_sample_checks
from tests.support import assert_rows, message, make_messages_df

WHITESPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2005\u200a\u2028\u2029\u202f\u205f\u3000"
NUMBER_PATTERN = re.compile(
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)", re.I | re.A
)

# Synthetic test data: numeric format edge cases and deliberately malformed tokens.
EDGE_CASE_TOKENS = [
    *[
        "",
        " ",
        ".",
        "+",
        "-",
        "--",
        "+-1",
        "1 2",
        "1.2.3",
        "1-",
        "1e",
        "e1",
        "1;2",
        "1/2",
        "1_0",
    ],
    *["1d", "1f", "1D", "1L", "0x1p3", "１２", "٣", "ERR"],
    *["\x001", "1\x1f", "\u200b1", "\ufeff1", "$1"],
    *[
        "0",
        "-0",
        "+7",
        "007",
        "9.",
        ".5",
        "1.0",
        "1e2",
        "1E-2",
        "1e400",
        "0" * 60 + "1",
        "9" * 400,
    ],
    *[
        "nan",
        "NaN",
        "-nan",
        "+NAN",
        "+-nan",
        "inf",
        "-INF",
        "+Infinity",
        "infinit",
        "nanx",
        "ınf",
    ],
    *["\t1\r\n", "\xa01\u3000", "\x851", "1\u2028", "1\n2"],
    *(
        str(sign * 2**n + offset)
        for n in (7, 15, 31, 63)
        for sign in (1, -1)
        for offset in (-1, 0)
    ),
]


def is_valid_token(token: str, data_type: str | None) -> bool:
    if data_type not in INTEGER_BITS:
        return bool(NUMBER_PATTERN.fullmatch(token))
    limit = 2 ** (INTEGER_BITS[data_type] - 1)
    return bool(re.fullmatch("[+-]?[0-9]+", token)) and -limit <= int(token) < limit


def assert_matches_python(spark, cases: list[tuple[str, str | None]]) -> None:
    expected = []
    for index, (text, data_type) in enumerate(cases):
        tokens = [token.strip(WHITESPACE) for token in text.split(",")]
        samples = [
            float(token) if NUMBER_PATTERN.fullmatch(token) else None
            for token in tokens
        ]
        invalid_positions = [
            i for i, token in enumerate(tokens) if not is_valid_token(token, data_type)
        ]
        all_finite = all(
            sample is not None and math.isfinite(sample) for sample in samples
        )
        first_invalid = min(invalid_positions, default=None)
        expected.append(
            (
                index,
                samples,
                None in samples,
                bool(invalid_positions),
                first_invalid,
                all_finite,
                len(tokens),
            )
        )

    messages_df = make_messages_df(
        spark, (message(text, data_type=dtype) for text, dtype in cases)
    )
    text = F.col("sample_data")
    actual_df = with_sample_checks(decode_samples(messages_df)).select(
        "row_index",
        "samples",
        "breaks_float",
        "breaks_own_type",
        first_invalid_position(text, F.col("data_type")).alias("first_bad"),
        is_numeric(F.col("samples")).alias("numeric"),
        token_count(text).alias("n_tokens"),
    )
    assert_rows(actual_df, expected)


def test_edge_case_tokens_match_reference_for_all_data_types(spark):
    texts = [
        template.format(token)
        for token in EDGE_CASE_TOKENS
        for template in ("{}", "1, {},2", "nan,{}")
    ]
    data_types = [*INTEGER_BITS, "float", "double", None]
    assert_matches_python(
        spark, [(text, dtype) for text in texts for dtype in data_types]
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    cases=st.lists(
        st.tuples(
            st.text("0129,,..+-eEnaifd \t\xa0", max_size=7),
            st.sampled_from(["int8", "float"]),
        ),
        min_size=60,
        max_size=60,
    )
)
def test_random_text_matches_reference(spark, cases):
    assert_matches_python(spark, cases)


def test_long_burst_is_fully_parsed(spark):
    assert_matches_python(
        spark, [("\t12, " * 60_000 + last, "int8") for last in ("1", "128", "x")]
    )


def test_null_text_decodes_to_null_and_passes_checks(spark):
    checked_df = with_sample_checks(
        decode_samples(make_messages_df(spark, [message(None, data_type="int")]))
    )
    assert_rows(
        checked_df, [(None, False, False)], "samples", "breaks_float", "breaks_own_type"
    )


def test_channel_number_parses_only_valid_int32_ids(spark):
    expected = {"2": 2, "02": 2, "+2": 2, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(["", " 2", "2\n", "2.0", "A", "2147483648", "２", None])
    df = make_messages_df(spark, (message(channel_id=text) for text in expected))
    assert_rows(
        df.select("channel_id", channel_number(F.col("channel_id"))), expected.items()
    )
