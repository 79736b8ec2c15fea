"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from bedwave.llm import duplicates, frames
from bedwave.llm.duplicates import drop_near_duplicates, near_duplicate_groups
from bedwave.llm.minhash import SimilarityConfig
from tests.llm.support import documents, make_edge_case_texts, table, words
from tests.support import as_if_large, assert_rows


def brute_force_duplicates(texts: list[str | None]) -> list[tuple]:
    tokenised = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w} for w in tokenised
    ]
    groups = [{doc_id} for doc_id in range(len(texts))]
    for (left_id, left), (right_id, right) in combinations(enumerate(shingles), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            for member in (merged := groups[left_id] | groups[right_id]):
                groups[member] = merged
    return [
        (i, len(shingles[i]), min(group), i == min(group))
        for i, group in enumerate(groups)
    ]


def apply_random_edits(
    rng: random.Random, tokens: list[str], n_edits: int
) -> list[str]:
    edited = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        edited[position] = f"new{rng.getrandbits(30)}"
    return edited


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus of near-threshold variants, an edit chain, copies and a shared passage."""
    rng = random.Random(4)
    base = words(rng, 120)
    passage = words(rng, 70)
    chain = [words(rng, 100)]
    variants = [apply_random_edits(rng, base, rng.randint(0, 6)) for _ in range(150)]
    subvariants = [apply_random_edits(rng, doc, 1) for doc in rng.sample(variants, 60)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    overlapping = [passage + words(rng, rng.randint(5, 60)) for _ in range(60)]
    unrelated = [words(rng, rng.randint(1, 80)) for _ in range(40)]
    texts = [
        " ".join(doc)
        for doc in variants + subvariants + chain + overlapping + unrelated
    ]
    texts += [texts[-1]] * 100 + [
        "ONE two\tthree",
        "one  TWO three\n",
        "É",
        "é",
        *make_edge_case_texts(),
    ]
    texts.append(texts[-1] + " and one more thought")
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_corpus()
    assert_rows(
        near_duplicate_groups(documents(spark, texts)), brute_force_duplicates(texts)
    )


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, monkeypatch
):
    texts = make_near_duplicate_corpus()
    monkeypatch.setattr(duplicates, "_POSTINGS_PER_SHARD", 5000)
    monkeypatch.setattr(frames, "BROADCAST_IDS", -1)
    with as_if_large(spark):
        groups = near_duplicate_groups(documents(spark, texts), block_docs=12)
        assert_rows(groups, brute_force_duplicates(texts))


def test_threshold_is_inclusive_and_edge_case_ids_are_handled(spark):
    def make_text(n_shingles: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = [
        (1, make_text(100, "a")),
        (2, make_text(75, "a")),
        (3, make_text(100, "b")),
        (4, make_text(74, "b")),
    ]
    rows += [
        (2, make_text(75, "a")),
        (-7, "twice"),
        (-7, "twice"),
        (None, make_text(100, "a")),
    ]
    docs = table(
        spark,
        [(*row, "own") for row in rows],
        "doc_id bigint, text string, kept string",
    )
    assert_rows(
        near_duplicate_groups(docs),
        [(1, 1, True), *[(2, 1, False), (-7, -7, True)] * 2, (3, 3, True), (4, 4, True)]
        + [(None, None, True)],
        *("doc_id", "component_id", "kept"),
    )
    expected = [(doc_id, "own") for doc_id in (1, 3, 4, -7, -7, None)]
    assert_rows(drop_near_duplicates(docs), expected, "doc_id", "kept")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_texts(spark, texts):
    assert_rows(
        near_duplicate_groups(documents(spark, texts)), brute_force_duplicates(texts)
    )


def test_collision_threshold_depends_on_miss_rate():
    assert (
        64
        < SimilarityConfig().least_collisions()
        < SimilarityConfig(miss_rate=1e-3).least_collisions()
        < 96
    )
    assert SimilarityConfig(percent=100).least_collisions() == 128
