"""Tests that token counts match the reference tokenizer libraries."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from bedwave.llm.lattice import WordTokenCounter
from bedwave.llm.token_counts import PreTokenizer, count_tokens, read_vocabulary
from tests.llm.support import documents, make_edge_case_texts, make_prose
from tests.support import assert_rows

PIECES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-3, -1), min_size=1
)


def make_unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Tokenizer:
    min_score = min(scores.values())
    byte_pieces = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256 * byte_fallback)
    ]
    return Tokenizer(
        Unigram([("<unk>", min_score), *scores.items(), *byte_pieces], 0, byte_fallback)
    )


@settings(deadline=None, max_examples=500)
@given(
    PIECES,
    st.lists(st.text("abé世\x01", min_size=1, max_size=14), min_size=1),
    st.booleans(),
)
def test_ties_and_unknown_tokens_match_unigram_tokenizer(scores, words, byte_fallback):
    expected = map(
        len, map(make_unigram_tokenizer(scores, byte_fallback).encode, words)
    )
    assert WordTokenCounter(scores, byte_fallback).count(words)[:, 0].tolist() == list(
        expected
    )


def test_score_ties_break_by_longest_final_piece():
    scores = {"a": -1.0, "b": -1.0, "ab": -2.0}
    assert WordTokenCounter(scores, False).count(["ab"]).tolist() == [[1, -2.0, 0]]


def test_document_token_counts_match_unigram_and_bpe_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = read_vocabulary(path, merges=True)
    bpe = SentencePieceProcessor(path)
    unigram = make_unigram_tokenizer(vocabulary.scores, True)
    rng = random.Random(5)
    texts = [
        *make_edge_case_texts(),
        "  two  spaces ",
        " " * 37 + "x",
        "a▁b ▁",
        "<s>1234</s>",
        "=" * 70,
    ]
    texts += [
        "The quick brown fox\n\n\tjumps.",
        *(make_prose(rng, 5) for _ in range(50)),
    ]
    texts += ["".join(rng.choices("ab  e\nnt.𝔘é", k=40)) for _ in range(200)]
    expected = [
        (doc_id, len(unigram.encode(bpe.normalize(text))), len(bpe.encode(text)))
        for doc_id, text in enumerate(text or "" for text in texts)
    ]
    counts = count_tokens(documents(spark, texts), vocabulary)
    assert_rows(counts, expected, "doc_id", "n_tokens", "n_merged_tokens")


@settings(deadline=None)
@given(PIECES, st.text("abé世", min_size=1, max_size=30), st.booleans())
def test_pre_tokenizer_preserves_token_counts(scores, text, byte_fallback):
    words, _ = PreTokenizer(scores, byte_fallback)([text])
    counter = WordTokenCounter(scores, byte_fallback, merges=True)
    assert (counter.count(words.to_pylist()).sum(axis=0) == counter.count([text])).all()
