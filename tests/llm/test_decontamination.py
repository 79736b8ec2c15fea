"""Tests for benchmark overlap detection against a brute-force n-gram search."""

import random
import re

import pytest

from bedwave.distributed import joins
from bedwave.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_texts,
    table,
    words,
)
from tests.support import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    texts: list[str | None], items: list[tuple]
) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        item_words = split(text)
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(item_words[start : start + 13], set()).add(item_id)
    rows = []
    for doc_id, doc in enumerate(map(split, texts)):
        hits, matched_ids = set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc) - length + 1):
                if doc[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    matched_ids |= ngram_index[doc[start : start + length]]
        item_ids = sorted(map(str, matched_ids - {None}))
        rows.append(
            (doc_id, len(doc), len(hits), item_ids, 0 < len(doc) <= 20 * len(hits))
        )
    return rows


@pytest.mark.parametrize(
    "shard_bytes", [10**6, 1500], ids=["one shard", "several shards"]
)
def test_overlap_matches_brute_force(spark, shard_bytes):
    rng = random.Random(7)
    passages = [words(rng, length) for length in (2, 3, 5, 12, 13, 14, *[30] * 14)]
    passages += [
        ["rare"],
        ["la"] * 20,
        passages[8][:20] + words(rng, 9),
        rng.choices("ab", k=60),
    ]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        items[9],
        (100, items[10][1]),
        (None, "no name here"),
        (101, None),
        (102, "?!"),
    ]
    texts = [
        "la " * 500,
        "No, name: HERE!",
        "a RARE thing",
        " ".join(rng.choices("ab", k=9000)),
    ]
    for passage in rng.choices(passages, k=150):
        excerpt = passage[rng.choice([0, 0, 1, 8]) : rng.choice([None, None, -1, 20])]
        prefix, suffix = (words(rng, rng.choice([0, 3, 200])) for _ in range(2))
        texts.append(rng.choice([" ", ", ", "\n"]).join(prefix + excerpt + suffix))
    texts += [
        " ".join(passages[4][:7]),
        " ".join(passages[4][7:]),
        *make_edge_case_texts(),
    ]
    texts.append(texts[-1] + " " + " ".join(text for _, text in items[:20]))
    rule = OverlapRule(shard_bytes=shard_bytes)
    marked = mark_contamination(
        documents(spark, texts), table(spark, items, ITEMS_SCHEMA), rule
    )
    assert_rows(marked, brute_force_contamination(texts, items), *RESULT_COLUMNS)


def test_large_benchmark_is_not_collected_to_driver(spark, monkeypatch):
    docs = documents(spark, ["a b c d e x c d", "b c", None])
    benchmark = table(
        spark, [(1, "a b c"), (2, "c d"), (3, "e"), (4, "z b c")], ITEMS_SCHEMA
    )
    with monkeypatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(
            type(docs), "toArrow", lambda df: pytest.fail(f"fetched {df.columns}")
        )
        marked = collect_by_id(
            mark_contamination(docs, benchmark, OverlapRule(shard_bytes=10))
        )
    assert (marked[0]["spans"], marked[0]["items"]) == (
        [(0, 5), (6, 8)],
        ["1", "2", "3"],
    )
    assert marked == collect_by_id(mark_contamination(docs, benchmark))


def test_five_percent_overlap_counts_as_contaminated(spark):
    docs = documents(spark, ["w " * 38 + "secret answer", "w " * 39 + "secret answer"])
    benchmark = table(spark, [(1, "Secret answer")], ITEMS_SCHEMA)
    assert collect_by_id(mark_contamination(docs, benchmark))[0]["spans"] == [(38, 40)]
    clean_docs = drop_contaminated(
        docs.selectExpr("*", "'own' AS contaminated"), benchmark
    )
    assert_rows(clean_docs, [(1, "own")], "doc_id", "contaminated")


def test_empty_benchmark_has_no_matches(spark):
    marked = mark_contamination(
        documents(spark, ["some text"]), table(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(marked, [(0, 2, 0, [], False)], *RESULT_COLUMNS)
