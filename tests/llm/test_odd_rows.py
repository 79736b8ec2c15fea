"""Tests that operators adding columns to documents handle edge-case rows and empty input."""

import os

import pytest
from pyspark.sql import functions as F

from bedwave.llm.decontamination import mark_contamination
from bedwave.llm.language_model import fit_masked_model, score_pseudo_likelihood
from bedwave.llm.mixing import plan_mix
from bedwave.llm.quality import fit_quality, score_quality
from bedwave.llm.surrogates import replace_personal_data
from bedwave.llm.token_counts import count_tokens, read_vocabulary
from bedwave.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import make_edge_case_texts, table
from tests.support import is_same, collect_sorted_rows

# Names that the operators use for intermediate columns, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "row",
    "label",
    "cell",
    "lot",
    "words",
    "digest",
    "names",
    "edits",
    "kind",
    "a.b",
]


def labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 AS toxic", "doc_id % 2 AS quality")


def vocabulary():
    return read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def benchmark(docs):
    return table(docs.sparkSession, [(1, "same text")], "item_id int, text string")


# Each entry is (operator, output column, expected value for blank text or None if not fixed).
OPERATORS = {
    "toxic": (
        lambda docs: score_toxicity(docs, fit_toxicity(docs, labels(docs))),
        "score",
        None,
    ),
    "quality": (
        lambda docs: score_quality(docs, fit_quality(docs, labels(docs))),
        "score",
        None,
    ),
    "language": (
        lambda docs: score_pseudo_likelihood(docs, fit_masked_model(docs)),
        "n_tokens",
        0,
    ),
    "tokens": (lambda docs: count_tokens(docs, vocabulary()), "n_tokens", 0),
    "mixing": (lambda docs: plan_mix(docs, {"source": (2, 1)}), "copies", 0),
    "overlap": (
        lambda docs: mark_contamination(docs, benchmark(docs)),
        "contaminated",
        False,
    ),
    "surrogates": (lambda docs: replace_personal_data(docs, "key"), "surrogates", []),
}
SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_preserves_other_columns(spark, name):
    operator, output_column, blank_value = OPERATORS[name]
    rows = [
        (doc_id, text, [None, "a"][doc_id % 2])
        for doc_id, text in enumerate(make_edge_case_texts())
    ]
    rows += [(None, "no id", None), (50, "told twice", "a"), (50, "told twice", "a")]
    conflicting_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, output_column], F.lit("own")
    )
    docs = table(spark, rows, SCHEMA).withColumns(conflicting_columns)
    result = operator(docs).toArrow()
    preserved_columns = ["doc_id", "text", "source", *INTERNAL_COLUMN_NAMES]
    assert collect_sorted_rows(result, *preserved_columns) == collect_sorted_rows(
        docs, *preserved_columns
    )
    values = [
        value for _, value in collect_sorted_rows(result, "doc_id", output_column)
    ]
    assert all(value == value and value not in (None, "own") for value in values)
    assert is_same(values[1], values[2]) and blank_value in (None, values[1])
    assert is_same(values[-1], values[-2])


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no rows", "only nulls"]
)
@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_and_all_null_tables(spark, name, rows):
    operator, output_column, _ = OPERATORS[name]
    assert len(
        collect_sorted_rows(operator(table(spark, rows, SCHEMA)), output_column)
    ) == len(rows)
