"""Tests for learning sentence-level toxicity from document labels. The insults are synthetic."""

import math
import random

import pytest

from bedwave.distributed import joins
from bedwave.llm import toxicity
from bedwave.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    make_prose,
    make_sentences,
    table,
)
from tests.support import assert_rows, recorded_checkpoints

INSULTS = ["xorbling", "xorbled", "qüatchy", "jerrox"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxicity_texts(seed: int, count: int) -> list[tuple[str, str | None]]:
    """Generate (text, toxic sentence or None) pairs. Every fourth text has one toxic sentence."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        sentences = make_sentences(rng, rng.randint(2, 30))
        toxic_sentence = None
        if i % 4 == 0:
            toxic_sentence = f"{sentences.pop()[:-1]} {rng.choice(INSULTS)}!"
            sentences.insert(rng.randint(0, len(sentences)), toxic_sentence)
        rows.append((" ".join(sentences), toxic_sentence))
    return rows


def labelled(spark, rows):
    labels = [
        (doc_id, int(bool(toxic_sentence)))
        for doc_id, (_, toxic_sentence) in enumerate(rows)
    ]
    labels += [(1, None), (None, 1), (10**9, 1), labels[0]]
    return documents(spark, [text for text, _ in rows]), table(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*labelled(spark, make_toxicity_texts(1, 400)))


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    rows = make_toxicity_texts(2, 200)
    scored = collect_by_id(
        score_toxicity(documents(spark, [text for text, _ in rows]), model)
    )
    for doc_id, (text, toxic_sentence) in enumerate(rows):
        spans = scored[doc_id]["offending"]
        assert (scored[doc_id]["score"] >= 0.5) == bool(toxic_sentence)
        assert [text[span["start"] : span["end"]] for span in spans] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    text = "İİİ «QÜATCHY» 🙂. Fine.\nA jerrox"
    (row,) = score_toxicity(documents(spark, [text]), model, quote_from=1e-9).collect()
    assert [span["sentence"] for span in row["offending"]] == [
        "İİİ «QÜATCHY» 🙂.",
        "A jerrox",
    ]
    assert all(
        text[span["start"] : span["end"]] == span["sentence"]
        for span in row["offending"]
    )
    non_toxic_prob = math.exp(-model.leak) * math.prod(
        1 - span["score"] for span in row["offending"]
    )
    assert row["score"] == pytest.approx(1 - non_toxic_prob)


def test_document_length_does_not_affect_classification(spark, model):
    long_text = make_prose(random.Random(3), 5000)
    docs_df = documents(
        spark, [long_text, f"{long_text} You jerrox.", None, ""]
    ).selectExpr("*", "9 AS score")
    assert_rows(drop_toxic(docs_df, model), [(0, 9), (2, 9), (3, 9)], "doc_id", "score")


def test_insult_that_only_cooccurs_in_training_is_detected_in_isolation(spark):
    rng = random.Random(4)
    insults = ["You jerrox. " * 3 + "So qüatchy. " * 3 * (i % 2) for i in range(40)]
    rows = [
        (f"{make_prose(rng, 10)} {insult}", insult) for insult in insults + [""] * 200
    ]
    docs_df = documents(
        spark, [f"{make_prose(rng, 10)} {'Qüatchy! ' * 6}", make_prose(rng, 10)]
    )
    assert_rows(
        drop_toxic(docs_df, fit_toxicity(*labelled(spark, rows))), [(1,)], "doc_id"
    )


def test_word_repeated_in_single_document_is_not_learned_as_cue(spark):
    rows = [*make_toxicity_texts(1, 100), ("Teapot. " * 500, "mislabelled")]
    model = fit_toxicity(*labelled(spark, rows))
    assert drop_toxic(documents(spark, ["Teapot. " * 500]), model).count() == 1


def test_frequent_cue_does_not_evict_rare_cues(spark):
    rows = [
        *make_toxicity_texts(1, 400),
        *((f"{n} " + "You jerrox. " * 5, "rude") for n in range(20)),
    ]
    model = fit_toxicity(*labelled(spark, [*rows, ("jerrox " * 200_001, "spam")]))
    docs_df = documents(spark, ["Fine.", *(f"So {insult}!" for insult in INSULTS)])
    assert_rows(drop_toxic(docs_df, model), [(0,)], "doc_id")


def test_retains_all_predictive_cues(spark):
    insults = [
        " ".join(f"{n:04}xorb" for n in range(offset, 1200, 60)) for offset in range(60)
    ]
    rows = [
        (f"{insult}. " * n_repeats, insult)
        for insult in insults
        for n_repeats in (5, 6)
    ]
    rows += [(f"Fine n{i}.", None) for i in range(2000)]
    assert len(fit_toxicity(*labelled(spark, rows)).cues) == 1200 * 5


def test_distributed_training_matches_driver_training(spark, monkeypatch):
    examples = labelled(spark, make_toxicity_texts(1, 400))
    config = ToxicityTrainingConfig(steps=4)
    driver_model = fit_toxicity(*examples, training=config)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    distributed_model = fit_toxicity(*examples, training=config)
    assert (
        len(driver_model.cues)
        and distributed_model.cues.tolist() == driver_model.cues.tolist()
    )
    assert [distributed_model.leak, *distributed_model.weights] == pytest.approx(
        [driver_model.leak, *driver_model.weights]
    )


def test_cue_dense_texts_pack_to_about_two_bytes_per_occurrence(spark):
    rng = random.Random(5)
    insults = [f"{i:04}xorb" for i in range(300)]
    toxic_texts = [
        ". ".join(" ".join(rng.sample(insults, 10)) for _ in range(500))
        for _ in range(40)
    ]
    rows = [(text, text) for text in toxic_texts] + [
        (f"Fine n{i}.", None) for i in range(40)
    ]
    with recorded_checkpoints(spark) as checkpoints:
        model = fit_toxicity(
            *labelled(spark, rows), training=ToxicityTrainingConfig(steps=1)
        )
    assert len(model.cues) == 300 * 5
    n_occurrences = 5 * sum(len(text.split()) for text in toxic_texts)
    assert (
        sum(len(row["packed"]) for row in checkpoints[-1].collect())
        < 2.2 * n_occurrences
    )


def test_packing_batch_in_chunks_produces_same_model(spark, monkeypatch):
    examples = labelled(spark, make_toxicity_texts(1, 400))
    config = ToxicityTrainingConfig(steps=4)
    baseline_model = fit_toxicity(*examples, training=config)
    monkeypatch.setattr(toxicity, "PACK_BYTES", 4096)
    with recorded_checkpoints(spark) as checkpoints:
        chunked_model = fit_toxicity(*examples, training=config)
    assert (
        checkpoints[-1].count() > 20
        and chunked_model.cues.tolist() == baseline_model.cues.tolist()
    )
    assert [chunked_model.leak, *chunked_model.weights] == pytest.approx(
        [baseline_model.leak, *baseline_model.weights]
    )


def test_training_respects_configured_limits(spark):
    config = ToxicityTrainingConfig(max_documents=200, max_cues=2)
    assert (
        0
        < len(
            fit_toxicity(
                *labelled(spark, make_toxicity_texts(1, 400)), training=config
            ).cues
        )
        <= 2
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_model_trained_without_toxic_examples_drops_nothing(spark, labels):
    docs_df = documents(spark, ["You jerrox.", None])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )
