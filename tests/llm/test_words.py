"""Tests for vectorised tokenisation and hashing against plain Python reference implementations."""

import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bedwave.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    chunk_by_cost,
    segment_unique,
    segment_sums,
)
from bedwave.llm.frames import bounded_sample, sum_partition_vectors
from bedwave.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    shingles,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("aAbÉé0 \t\n\x0b\0,.\xa0🙂", max_size=60), max_size=6
)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def assert_one_to_one(values: list, hashes: np.ndarray) -> None:
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@pytest.mark.parametrize(
    ("folding", "word"),
    [
        (WHITESPACE_SPLIT_TABLE, r"[^ \t-\r]+"),
        (PUNCTUATION_SPLIT_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_words_and_shingles_map_one_to_one_to_hashes(folding, word, texts):
    expected = [re.findall(word, (text or "").translate(LOWER)) for text in texts]
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], folding)
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert_one_to_one(
        [token for tokens in expected for token in tokens], words.hashes()
    )
    trigrams = [
        tuple(tokens[i : i + 3])
        for tokens in expected
        if tokens
        for i in range(max(len(tokens) - 2, 1))
    ]
    assert_one_to_one(trigrams, shingles(words.hashes(), words.counts, 3)[0])


def test_long_word_hashes_depend_on_every_byte_and_on_chunk_order():
    variants = ["a" * i + "b" + "a" * (39 - i) for i in range(40)]
    texts = [*variants, "a" * 40, "a" * 41, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    assert_one_to_one(
        texts, split_words(pa.array(texts), WHITESPACE_SPLIT_TABLE).hashes()
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 4), max_size=5), max_size=6))
def test_segment_sums_and_unique_values(segments):
    values = np.array([value for segment in segments for value in segment], np.int64)
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    assert segment_sums(values, offsets).tolist() == [
        sum(segment) for segment in segments
    ]
    unique_values, unique_offsets = segment_unique(values, offsets)
    assert [
        unique_values[a:b].tolist() for a, b in zip(unique_offsets, unique_offsets[1:])
    ] == [sorted({*s}) for s in segments]


@settings(deadline=None)
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_index_finds_only_indexed_keys(keys, probe_keys):
    keys = sorted(keys)
    positions = HashIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert positions.tolist() == [
        keys.index(x) if x in keys else len(keys) for x in keys + probe_keys
    ]


def test_chunk_by_cost_covers_all_items():
    assert list(chunk_by_cost(np.array([4, 4, 4, 50, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_sums_vectors_across_partitions(spark):
    def compute_partition_vector(batches):
        return sum(batch["id"].to_numpy().sum() for batch in batches) * np.arange(
            20_000.0
        )

    assert (
        sum_partition_vectors(spark.range(0, 10, 1, 4), compute_partition_vector)
        == 45 * np.arange(20_000)
    ).all()
    assert not sum_partition_vectors(spark.range(0), compute_partition_vector).any()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 5000, 1, n), 20, "id").collect() for n in (1, 7)
    )
    assert len(single_partition_sample) == 20 and sorted(
        single_partition_sample
    ) == sorted(multi_partition_sample)
