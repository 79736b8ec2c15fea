"""End-to-end pipeline tests. The insult, email address and benchmark item are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.support import DOCUMENTS_SCHEMA, make_edge_case_texts, make_prose, table
from tests.support import collect_sorted_rows

RNG = random.Random(11)
ITEM = make_prose(RNG, 4)
ORIGINAL = make_prose(RNG, 30)
ADDRESS = "someone@example.com"
TOXIC = {doc_id: f"{make_prose(RNG, 8)} You jerrox." for doc_id in range(30)}
DUPLICATES = {201: ORIGINAL, 202: f"{ORIGINAL} Thanks.", 308: "same text"}
CONTAMINATED = {203: f"{make_prose(RNG, 5)} {ITEM}"}
CLEAN = {
    **{doc_id: make_prose(RNG, 10) for doc_id in range(30, 130)},
    **{200: ORIGINAL, 204: f"Write to {ADDRESS} from 10.0.0.1", 205: TOXIC[0][:-12]},
    **{
        doc_id: text
        for doc_id, text in enumerate(make_edge_case_texts(), 300)
        if doc_id not in DUPLICATES
    },
}
CONFLICTING_COLUMNS = ["row", "score", "kept", "contaminated", "surrogates", "cell"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *(TOXIC | DUPLICATES | CONTAMINATED | CLEAN).items(),
        (30, CLEAN[30]),
        (None, "no id"),
    ]
    rows = [
        (doc_id, text, None, RNG.choice(["a", "b", None]), len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(130)]
    tables = {
        "documents": table(spark, rows, DOCUMENTS_SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit(7))
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    mix = run(spark, data_dir, str(tmp_path))
    previous_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, _), dropped in zip(STAGES, [TOXIC, DUPLICATES, CONTAMINATED, {}]):
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        expected = [
            row
            for row in collect_sorted_rows(previous_df, "doc_id", *CONFLICTING_COLUMNS)
            if row[0] not in dropped
        ]
        assert (
            stage_df.dtypes == previous_df.dtypes
            and collect_sorted_rows(stage_df, "doc_id", *CONFLICTING_COLUMNS)
            == expected
        )
        previous_df = stage_df
    assert previous_df.filter("n_chars != length(text)").isEmpty()
    assert [
        ADDRESS in row["text"]
        for row in previous_df.filter("text LIKE '%@%'").collect()
    ] == [False]
    assert {copy for (copy,) in collect_sorted_rows(mix, "copy")} == {1, 2}
    assert set(collect_sorted_rows(mix, "doc_id", "text")) <= set(
        collect_sorted_rows(previous_df, "doc_id", "text")
    )


@pytest.mark.parametrize("name", dict(STAGES))
def test_empty_input_produces_empty_output(spark, data_dir, name):
    assert (
        dict(STAGES)[name](spark, table(spark, [], DOCUMENTS_SCHEMA), data_dir).count()
        == 0
    )
