"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts.

Words and word sequences are identified by 64-bit hashes throughout this package.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bedwave.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    chunk_by_cost,
    concat_ranges,
    segment_sums,
    splitmix64,
)

# Bytes of text processed at a time, chosen so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 256 * 1024

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _make_translation_table(separators: bytes) -> bytes:
    return re.sub(separators, b" ", bytes(range(256)).lower())


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _make_translation_table(rb"[\t-\r]")
PUNCTUATION_SPLIT_TABLE = _make_translation_table(rb"[^0-9a-z\x80-\xff]")

# Classifies each byte as a space, a word character or punctuation.
_BYTE_CLASS_TABLE = re.sub(
    rb"[^ a]", b".", re.sub(rb"[0-9A-Za-z\x80-\xff]", b"a", bytes(range(256)))
)


@dataclass(frozen=True)
class Words:
    """Word spans in a buffer of concatenated texts, each with a newline appended."""

    raw: np.ndarray
    folded: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each case-folded word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = uint64_view[starts] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            return splitmix64(blocks + remaining.view(np.uint64) * _HASH_MULTIPLIER)

        hashes = hash_blocks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += segment_sums(
            tail_hashes, lengths_to_offsets(n_tail_blocks), np.uint64
        )
        return hashes


def text_bytes(texts: pa.Array, terminator: bytes = b"\n") -> tuple[bytes, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and offsets.

    Null texts are treated as empty.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), terminator, b""
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2].to_pybytes()[: offsets[-1]], offsets


def split_words(
    texts: pa.Array, translation_table: bytes, marks_apart: bool = False
) -> Words:
    """Split the texts into words using one of this module's byte translation tables.

    With ``marks_apart``, each run of ASCII punctuation that the table keeps is a separate word.
    """
    raw, byte_bounds = text_bytes(texts)
    padded = raw.translate(translation_table) + b" " * 8
    folded = np.frombuffer(padded, np.uint8)
    if marks_apart:
        boundaries = np.flatnonzero(
            change_mask(np.frombuffer(padded.translate(_BYTE_CLASS_TABLE), np.uint8))
        )
        non_space_idx = np.flatnonzero(folded[boundaries] != ord(" "))
        starts = boundaries[non_space_idx]
        ends = boundaries[non_space_idx + 1]
    else:
        boundaries = np.flatnonzero(np.diff(folded != ord(" "), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
    return Words(
        raw=np.frombuffer(raw, np.uint8),
        folded=folded,
        byte_bounds=byte_bounds,
        starts=starts,
        lengths=ends - starts,
        bounds=np.searchsorted(starts, byte_bounds),
    )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each position, ignoring text boundaries."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined[:-offset] += hashes[offset:]
    return splitmix64(combined)


def pad_sequences(
    values: np.ndarray, counts: np.ndarray, pad_width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad before, between and after the sequences, and return the array and their start offsets."""
    offsets = lengths_to_offsets(counts + pad_width) + pad_width
    padded = np.full(offsets[-1], pad_value, values.dtype)
    padded[concat_ranges(offsets[:-1], counts)] = values
    return padded, offsets[:-1]


def shingles(
    hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order, and per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    padded, starts = pad_sequences(hashes, counts, width - 1, 0)
    n_shingles = np.maximum(counts - width + 1, counts > 0)
    return ngram_hashes(padded, width)[
        concat_ranges(starts, n_shingles)
    ], lengths_to_offsets(n_shingles)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    return chunk_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )
