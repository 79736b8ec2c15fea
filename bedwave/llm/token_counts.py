"""Token counting without materializing the tokens.

Texts are normalised with the tokenizer's normaliser, then split into *words* between any two
characters that are not adjacent in any vocabulary piece. Words are deduplicated within each chunk
of texts and counted once by :class:`bedwave.llm.lattice.WordTokenCounter`.
"""

import sys
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from bedwave.llm.arrays import lengths_to_offsets, segment_sums
from bedwave.llm.frames import with_text_columns
from bedwave.llm.lattice import WordTokenCounter
from bedwave.llm.words import chunk_texts

COUNTS_SCHEMA = {
    "n_tokens": "bigint",
    "best_score": "double",
    "n_merged_tokens": "bigint",
}

# Larger chunks benefit more from word deduplication.
_CHUNK_BYTES = 32 * 1024 * 1024
_LATTICE_BYTES = 32 * 1024


@dataclass(frozen=True)
class Vocabulary:
    """Piece scores and the serialized SentencePiece model used to normalise text.

    Attributes:
        merges: whether the scores also define merge priorities for byte-pair encoding (BPE).
    """

    scores: dict[str, float]
    byte_fallback: bool
    model: bytes
    merges: bool = False


def read_vocabulary(path: str, merges: bool = False) -> Vocabulary:
    """Load a SentencePiece model from a local file. Executors receive it in the task closure."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    return Vocabulary(
        scores, any(map(model.is_byte, ids)), model.serialized_model_proto(), merges
    )


class PreTokenizer:
    """Splits texts at positions that are token boundaries in every possible segmentation."""

    def __init__(self, pieces: Collection[str], byte_fallback: bool):
        bigrams = {pair for piece in pieces for pair in pairwise(map(ord, piece))}
        bigram_chars = sorted({char for pair in bigrams for char in pair})
        # Character classes: 0 is out of vocabulary, and 1 occurs only as a single-character piece.
        # Every other character has its own class.
        self._kinds = np.zeros(sys.maxunicode + 1, np.int32)
        self._kinds[[ord(piece) for piece in pieces if len(piece) == 1]] = 1
        self._kinds[bigram_chars] = np.arange(2, len(bigram_chars) + 2)
        self._is_cut = np.ones((len(bigram_chars) + 2,) * 2, bool)
        for left, right in bigrams:
            self._is_cut[self._kinds[left], self._kinds[right]] = False
        if not byte_fallback:
            unknown = [
                0,
                *(
                    self._kinds[char]
                    for char in bigram_chars
                    if chr(char) not in pieces
                ),
            ]
            self._is_cut[np.ix_(unknown, unknown)] = False

    def __call__(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words and the word count of each text."""
        joined = "".join(texts)
        offsets = lengths_to_offsets(list(map(len, texts)))
        classes = self._kinds.take(np.frombuffer(joined.encode("utf-32-le"), "<i4"))
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            classes[:-1] * len(self._is_cut) + classes[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        raw = f"{joined} ".encode()
        byte_offsets = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)[
            boundaries
        ]
        buffers = map(pa.py_buffer, (byte_offsets.astype(np.int32), raw))
        words = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)
        return words, np.diff(boundaries.searchsorted(offsets))


class _TextTokenCounter:
    """Counts tokens per text, lazily initialising the tokenizer components on the executor."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    @cached_property
    def _tools(self) -> tuple[SentencePieceProcessor, PreTokenizer, WordTokenCounter]:
        vocab_args = (self._vocabulary.scores, self._vocabulary.byte_fallback)
        normaliser = SentencePieceProcessor(model_proto=self._vocabulary.model)
        return (
            normaliser,
            PreTokenizer(*vocab_args),
            WordTokenCounter(*vocab_args, self._vocabulary.merges),
        )

    def __call__(self, texts: pa.Array) -> tuple:
        normaliser, pre_tokenizer, counter = self._tools
        chunks = (
            texts[chunk].fill_null("").to_pylist() for chunk in chunk_texts(texts)
        )
        words, n_words = zip(
            *(pre_tokenizer(list(map(normaliser.normalize, chunk))) for chunk in chunks)
        )
        words = pa.concat_arrays(words).dictionary_encode()
        offsets = lengths_to_offsets(np.hstack(n_words))
        word_metrics = np.zeros((len(words.dictionary), 3))
        for chunk in chunk_texts(words.dictionary, _LATTICE_BYTES):
            word_metrics[chunk] = counter.count(words.dictionary[chunk].to_pylist())
        word_ids = words.indices.to_numpy()
        n_tokens, score, n_merged = (
            segment_sums(metric[word_ids], offsets) for metric in word_metrics.T
        )
        return (
            n_tokens,
            score,
            n_merged if self._vocabulary.merges else [None] * len(texts),
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``best_score`` for the best unigram segmentation of each full text.

    Scores are summed in double precision. If the vocabulary has merges, ``n_merged_tokens`` is the
    BPE token count, computed from the same piece matches; otherwise it is null. BOS and EOS tokens
    are not counted, and their literal strings are treated as ordinary text.

    Null and empty texts have zero tokens and a score of 0. Rows are processed independently, so
    duplicates get identical results and empty input produces empty output. Other columns are
    preserved unless they share a name with an output column.
    """
    return with_text_columns(
        docs, _TextTokenCounter(vocabulary), COUNTS_SCHEMA, portion_bytes=_CHUNK_BYTES
    )
