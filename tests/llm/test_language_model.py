"""Tests for the window network's numerics and for masked model training and scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from bedwave.distributed import joins
from bedwave.llm.language_model import (
    MaskedTrainingConfig,
    fit_masked_model,
    score_pseudo_likelihood,
    tokenise,
)
from bedwave.llm.window_network import HuffmanTree, WindowNetwork
from tests.llm.support import collect_by_id, documents

COUNTS = np.array([50, 1, 7, 7, 20, 3])


def network(noise_scale: float) -> WindowNetwork:
    net = WindowNetwork(HuffmanTree(COUNTS), context_size=2, width=4, seed=0)
    noise = np.random.default_rng(0).normal(size=len(net.parameters))
    net.parameters = net.parameters + noise_scale * noise
    return net


def make_phrases(rng: random.Random, count: int) -> list[str]:
    """Generate synthetic word pairs in which each word fully determines the other."""
    return [
        word
        for n in rng.choices(range(12), k=count)
        for word in (f"left{n}", f"right{n}")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [
        " ".join([*make_phrases(rng, 200), f"once{doc_id}"]) for doc_id in range(600)
    ]
    return fit_masked_model(
        documents(spark, texts), MaskedTrainingConfig(mask_rate=1.0)
    )


def test_probabilities_sum_to_one_and_initially_match_frequencies():
    contexts = np.tile([6, 2], (6, 1))
    symbols = np.arange(6)
    assert np.exp(
        network(0.5).log_probabilities(contexts, symbols)
    ).sum() == pytest.approx(1)
    initial_probs = np.exp(network(0).log_probabilities(contexts, symbols))
    assert initial_probs == pytest.approx(COUNTS / COUNTS.sum())


def test_gradients_match_finite_differences():
    net = network(0.5)
    contexts = np.array([[0, 6], [2, 2], [0, 4]])
    targets = np.array([1, 0, 1])
    row_indices, row_gradients = net.gradients(contexts, targets)
    analytic = np.zeros((len(net.parameters) // 4, 4))
    analytic[row_indices] = row_gradients
    initial_params, numerical = net.parameters, []
    for delta in 1e-3 * np.eye(len(initial_params)):
        net.parameters = initial_params + delta
        log_prob_plus = net.log_probabilities(contexts, targets).sum()
        net.parameters = initial_params - delta
        numerical.append(
            (log_prob_plus - net.log_probabilities(contexts, targets).sum()) / 2e-3
        )
    assert analytic.ravel() == pytest.approx(numerical, abs=2e-3)


def test_every_position_is_a_training_target(spark):
    text = " ".join(f"word{i}" for i in range(200))
    net = fit_masked_model(documents(spark, [f"{text} {text}"], 1)).network
    # A tree node's weights stay zero unless a word in its subtree is a training target.
    node_weights = net.parameters.reshape(-1, MaskedTrainingConfig().width)[-200:, :-1]
    assert node_weights.any(axis=1).all()


def test_uses_left_and_right_context(spark, model):
    ordered = make_phrases(random.Random(5), 100)
    shuffled = random.Random(5).sample(ordered, len(ordered))
    docs = documents(spark, [" ".join(ordered), " ".join(shuffled)])
    scored = collect_by_id(score_pseudo_likelihood(docs, model))
    # With one-sided context, every second word has 12 candidates, so perplexity is 3.5 at best.
    assert scored[0]["perplexity"] < 1.5 and scored[1]["perplexity"] > 24


def test_out_of_vocabulary_words_are_scored_by_frequency(spark, monkeypatch):
    corpus = documents(spark, ["a b " * 50 + "stone " * 8 + "notes " * 2 + "once"], 1)
    small_model = fit_masked_model(corpus, MaskedTrainingConfig(vocabulary=2))
    docs = documents(spark, ["a stone", "a notes", "a tnsoe", "a stone", None], 1)
    broadcast_rows = collect_by_id(score_pseudo_likelihood(docs, small_model))
    frequent, rare, unseen = (broadcast_rows[i]["log_likelihood"] for i in range(3))
    assert (
        frequent - rare == pytest.approx(math.log(8 / 2), abs=1e-5)
        and rare > unseen + 5
    )
    assert [broadcast_rows[i]["n_spelled"] for i in range(3)] == [0, 0, 1]
    assert small_model.spelled_share == pytest.approx(1 / 11)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    joined_rows = collect_by_id(score_pseudo_likelihood(docs, small_model))
    assert all(
        joined_rows[i][2:] == pytest.approx(row[2:])
        for i, row in broadcast_rows.items()
    )


def test_log_likelihood_sums_over_all_tokens(spark, model):
    text = "Left3 right3?!unseen left5"
    symbols = model.vocabulary.find(tokenise(pa.array([text])).hashes())
    padded = np.pad(symbols, 2, constant_values=len(model.vocabulary) + 1)
    expected = sum(
        math.log(model.spelling[byte] / model.spelling.sum()) for byte in b"?! unseen "
    )
    for i in range(len(symbols)):
        context = np.delete(padded[i : i + 5], 2)
        expected += model.network.log_probabilities(context[None], symbols[i : i + 1])[
            0
        ]
    scored = collect_by_id(
        score_pseudo_likelihood(documents(spark, ["right1", text, None], 1), model)
    )
    assert scored[1][2:] == pytest.approx(
        (5, 2, expected, math.exp(-expected / 5)), rel=1e-4
    )
    assert scored[2][2:] == (0, 0, 0.0, None)
