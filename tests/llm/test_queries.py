"""Tests for the named queries, run against the sample tables."""

import html
import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from bedwave.llm import queries
from bedwave.llm.queries_sql import BENCHMARK_OVERLAP, NEAR_DUPLICATES
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


def read_input_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, NEAR_DUPLICATES),
        (queries.benchmark_overlap, BENCHMARK_OVERLAP),
    ],
    ids=["near_duplicates", "benchmark_overlap"],
)
def test_exact_queries_match_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        assert_same_table(query(spark, data_dir), pa.table(conn.sql(statement)))


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_meet_held_out_accuracy_target(spark, data_root, query, label):
    data_dir = f"{data_root}/sf0.1"
    scored = query(spark, data_dir).toPandas()
    assert (
        len(scored) == len(read_input_table(data_dir, "documents"))
        and scored.score.between(0, 1).all()
    )
    held_out = scored[scored.held_out].merge(read_input_table(data_dir, "labels"))
    assert (held_out.predicted == held_out[label]).mean() >= 0.97


def test_every_document_has_a_likelihood(spark, data_dir):
    scored = queries.pseudo_likelihoods(spark, data_dir).toPandas()
    assert len(scored) == len(read_input_table(data_dir, "documents"))
    assert (scored.log_likelihood < 0).all() and np.isfinite(scored.perplexity).all()


def test_every_document_has_tokens(spark, data_dir):
    counts = (
        queries.token_counts(spark, data_dir)
        .toPandas()
        .merge(read_input_table(data_dir, "documents"))
    )
    assert counts.n_tokens.between(1, 4 * counts.n_chars + 1).all()


def test_source_mix_meets_targets_within_tolerance(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.01)
    assert (mix.taken <= 2 * mix["size"]).all()


def test_neighbours_meet_recall_target(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    neighbours = queries.embedding_neighbours(spark, data_dir).toPandas()
    embeddings = read_input_table(data_dir, "embeddings").set_index("vec_id").embedding
    vectors = np.stack(embeddings).astype(float)
    recalls = []
    for query_id in embeddings.index[embeddings.index % 20 == 0]:
        expected = (
            pd.Series(vectors @ embeddings[query_id], embeddings.index)
            .drop(query_id)
            .nlargest(20)
        )
        recalls.append(
            expected.index.isin(
                neighbours.vec_id[neighbours.query_id == query_id]
            ).mean()
        )
    assert np.mean(recalls) >= 0.93


def test_page_texts_match_article_content(spark, data_dir):
    pages = (
        queries.page_texts(spark, data_dir)
        .toPandas()
        .merge(read_input_table(data_dir, "pages"))
    )
    assert len(pages) == len(read_input_table(data_dir, "pages"))
    for page in pages.itertuples():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        ]
        assert page.text == "\n\n".join(blocks)


def test_replaces_all_pii_and_preserves_other_text(spark, data_dir):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\(\d+\) \d+-\d+|(?i:[0-9a-f]{16,})|AKIA\w{16}"
    )
    pseudonymised = queries.pseudonymised_texts(spark, data_dir).toPandas()
    joined = pseudonymised.merge(
        read_input_table(data_dir, "documents"), on="doc_id", suffixes=("", "_before")
    )
    assert joined.n_replaced.sum() > 50
    for row in joined.itertuples():
        assert not any(
            value in row.text for value in re.findall(pii_pattern, row.text_before)
        )
        assert re.sub(pii_pattern, "", row.text) == re.sub(
            pii_pattern, "", row.text_before
        )
