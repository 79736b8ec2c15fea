"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence from its *cues*, which are word and word-prefix features. The
document score is the noisy-or of its sentence scores. Training needs only document-level labels,
but the sentence scores still locate the toxic content.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.joins import can_broadcast
from bedwave.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    change_mask,
    downcast_counts,
    concat_ranges,
    segment_sums,
    splitmix64,
)
from bedwave.llm.frames import (
    Batches,
    bounded_sample,
    wrap_rows,
    chunk_batches,
    deduplicate_labels,
    unwrap_rows,
    with_text_columns,
)
from bedwave.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    split_words,
    text_bytes,
    chunk_texts,
)
from bedwave.schemas import to_ddl
from bedwave.sources.storage import materialize

SCORES = {
    "score": "double",
    "offending": "array<struct<start:bigint,end:bigint,score:double,sentence:string>>",
}

# Prefix lengths in bytes. Prefixes let the inflected forms of a word share features.
_STEM_BYTES = (4, 5, 6, 7)
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
_WIDE_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"

# Baseline logit of a sentence without cues. Scores are relative to it, so such a sentence scores
# zero and length alone cannot make a document toxic.
_NEUTRAL_LOGIT = -3.0

# A cue is counted once per sentence, up to this cap per document. Repetition still contributes,
# but a single long document cannot dominate the counts.
_VOTES = 5

# Approximate limit on the text packed into one row, regardless of the task's batch size.
PACK_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters for the toxicity model.

    Attributes:
        max_documents: maximum number of labelled documents to train on, sampled by id hash.
        max_cues: if set, limits the model to this many of the strongest cues. Defaults to all.
        least_evidence: minimum G statistic for a cue's association with toxic documents.
        doubt: L1 penalty on the weight of a cue at the minimum G statistic, which removes spurious
            cues. The penalty decays quickly as the statistic increases.
        trust: prior mean of a cue's weight, as a fraction of its log odds ratio. A cue that was
            always explained by other cues in training therefore still counts when it occurs alone.
        ridge: L2 penalty on a weight's deviation from its prior mean.
        steps: number of gradient steps.
    """

    max_documents: int = 30_000
    max_cues: int | None = None
    least_evidence: float = 15.0
    doubt: float = 4.0
    trust: float = 0.1
    ridge: float = 3.0
    steps: int = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes in ascending order, their weights, and the hazard of a document without cues."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float


def _extract_features(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and a matrix with one row per word: its hash, then its prefix hashes."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    words = split_words(normalised, PUNCTUATION_SPLIT_TABLE)
    prefix_hashes = [
        splitmix64(words.hashes(size) + np.uint64(size)) for size in _STEM_BYTES
    ]
    return words, np.column_stack([words.hashes(), *prefix_hashes])


def _sentence_ends(raw: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_ENDS_SENTENCE.take(raw))


def _find_cue_occurrences(
    texts: pa.Array, cues: HashIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each match's text, sentence and cue index. Sentences are numbered across all texts."""
    words, features = _extract_features(texts)
    match_idx, cue_idx = cues.matches(features.ravel())
    starts = words.starts[match_idx // features.shape[1]]
    text_idx = np.searchsorted(words.byte_bounds, starts, "right") - 1
    return text_idx, np.searchsorted(_sentence_ends(words.raw), starts), cue_idx


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log(1 - score) from each sentence's summed weights. Hazards add under noisy-or."""
    return np.logaddexp(0, _NEUTRAL_LOGIT + weight_sums) - np.logaddexp(
        0, _NEUTRAL_LOGIT
    )


def _count_features(batches: Batches) -> Batches:
    """Yield each feature's capped sentence counts by label and its toxic document frequency."""
    for batch in chunk_batches(batches):
        words, features = _extract_features(batch["text"])
        sorted_hashes = np.sort(features, axis=None)
        unique_hashes = sorted_hashes[change_mask(sorted_hashes)]
        feature_idx = (
            HashIndex(unique_hashes).find(features.ravel()).reshape(features.shape)
        )
        ends = _sentence_ends(words.raw)
        pair_keys = np.sort(
            feature_idx * len(ends) + np.searchsorted(ends, words.starts)[:, None],
            axis=None,
        )
        cue_idx, sentence_idx = np.divmod(pair_keys[change_mask(pair_keys)], len(ends))
        text_idx = np.searchsorted(words.byte_bounds, ends, "right")[sentence_idx] - 1
        group_starts = np.flatnonzero(change_mask(cue_idx) | change_mask(text_idx))
        capped_counts = np.minimum(np.diff(group_starts, append=len(cue_idx)), _VOTES)
        is_toxic = batch["label"].to_numpy()[text_idx[group_starts]] == 1
        cue_offsets = lengths_to_offsets(np.bincount(cue_idx[group_starts]))
        yield pa.record_batch(
            {
                "cue": unique_hashes.view(np.int64),
                "toxic": segment_sums(capped_counts * is_toxic, cue_offsets, np.int64),
                "clean": segment_sums(capped_counts * ~is_toxic, cue_offsets, np.int64),
                "witnesses": segment_sums(is_toxic, cue_offsets, np.int64),
            }
        )


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the counts at their maximum-likelihood rate."""
    return sum(
        F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0)
        for n in (toxic, clean)
    )


def _select_cues(examples: DataFrame, training: ToxicityTrainingConfig) -> pa.Table:
    """Select features overrepresented in toxic documents by G-test, with their weight priors."""
    totals = examples.selectExpr("count_if(label = 1)", "count_if(label = 0)").first()
    total_toxic, total_clean = (
        F.lit(_VOTES * total).cast("double") for total in totals
    )
    count_cols = ("toxic", "clean", "witnesses")
    feature_counts = (
        examples.mapInArrow(
            _count_features, to_ddl(dict.fromkeys(("cue", *count_cols), "bigint"))
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    alt_loglik = _log_likelihood(toxic, clean) + _log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_stat = 2 * (alt_loglik - _log_likelihood(total_toxic, total_clean))
    is_significant = (toxic * total_clean > clean * total_toxic) & (
        g_stat >= training.least_evidence
    )
    odds_ratio = F.try_divide((toxic + 0.5) * total_clean, (clean + 0.5) * total_toxic)
    cues = feature_counts.filter(is_significant & (F.col("witnesses") > 1))
    if training.max_cues is not None:
        cues = cues.orderBy(g_stat.desc(), "cue").limit(training.max_cues)
    priors = cues.select(
        "cue",
        (training.doubt * (training.least_evidence / g_stat) ** 4).alias("doubt"),
        (training.trust * F.log(odds_ratio)).alias("expected"),
    ).toArrow()
    return priors.take(np.argsort(priors["cue"].to_numpy().view(np.uint64)))


class _Bags(NamedTuple):
    """Labelled documents as bags of sentences. Sentences with the same cues share one *pattern*.

    Each pattern has a segment of ``cues`` and a count of its sentences in clean documents, which
    is enough because their losses are additive. Each sentence in a toxic document has a
    ``pattern`` index and a ``bag`` index.
    """

    cues: np.ndarray
    lengths: np.ndarray
    in_clean: np.ndarray
    pattern: np.ndarray
    bag: np.ndarray
    n_toxic: int
    n_bags: int

    def sums(self, weights: np.ndarray, leak: float) -> np.ndarray:
        """Return the loss gradient, followed by the leak-attributed and total document counts."""
        cues = self.cues.astype(np.intp)
        weight_sums = segment_sums(weights.take(cues), lengths_to_offsets(self.lengths))
        hazard = leak + np.bincount(
            self.bag, _hazard(weight_sums[self.pattern]), self.n_toxic
        )
        clean_odds = np.exp(-hazard) / -np.expm1(-hazard)
        toxic_term = np.bincount(self.pattern, clean_odds[self.bag], len(weight_sums))
        pattern_grad = (self.in_clean - toxic_term) / (
            1 + np.exp(-_NEUTRAL_LOGIT - weight_sums)
        )
        gradient = np.bincount(cues, pattern_grad.repeat(self.lengths), len(weights))
        return np.append(gradient, [leak * (1 + clean_odds).sum(), self.n_bags])


def _iter_sentence_cues(
    texts: pa.Array, cues: HashIndex
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, the matched cues and each sentence's cue count, cue hash and text index."""
    for chunk in chunk_texts(texts):
        text_idx, sentence_idx, cue_idx = _find_cue_occurrences(texts[chunk], cues)
        starts = np.flatnonzero(change_mask(sentence_idx))
        lengths = np.diff(starts, append=len(cue_idx))
        pattern_hashes = segment_sums(
            splitmix64((cue_idx + 1).view(np.uint64)),
            lengths_to_offsets(lengths),
            np.uint64,
        )
        yield downcast_counts(cue_idx), lengths, pattern_hashes, chunk.start + text_idx[
            starts
        ]


def _build_bags(batch: pa.RecordBatch, cues: HashIndex) -> _Bags:
    cue_idx, lengths, pattern_hashes, bag_idx = map(
        np.concatenate, zip(*_iter_sentence_cues(batch["text"], cues))
    )
    is_toxic = batch["label"].to_numpy() == 1
    _, first_idx, pattern_idx = np.unique(
        pattern_hashes, return_index=True, return_inverse=True
    )
    return _Bags(
        cues=cue_idx[
            concat_ranges(lengths_to_offsets(lengths)[first_idx], lengths[first_idx])
        ],
        lengths=downcast_counts(lengths[first_idx]),
        in_clean=downcast_counts(
            np.bincount(pattern_idx[~is_toxic[bag_idx]], minlength=len(first_idx))
        ),
        pattern=downcast_counts(pattern_idx[is_toxic[bag_idx]]),
        bag=downcast_counts((np.cumsum(is_toxic) - 1)[bag_idx[is_toxic[bag_idx]]]),
        n_toxic=int(is_toxic.sum()),
        n_bags=len(batch),
    )


def _pack_bags(batches: Batches, cues: HashIndex, pack_bytes: int) -> Batches:
    """Yield one row of pickled :class:`_Bags` fields per batch, or per chunk of a large batch."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], pack_bytes):
            yield pa.record_batch(
                {"packed": [pickle.dumps(tuple(_build_bags(batch[chunk], cues)))]}
            )


def _unpack_bags(packed: bytes) -> _Bags:
    return _Bags(*pickle.loads(packed))


def _make_bag_aggregator(
    packed: DataFrame,
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Return a function that aggregates :meth:`_Bags.sums` over all bags.

    Bags are collected to the driver if their measured size is small enough to broadcast.
    Otherwise they stay on the executors.
    """
    if can_broadcast(packed.agg(F.sum(F.octet_length("packed"))).first()[0] or 0):
        local_bags = [
            _unpack_bags(blob)
            for blob in sorted(packed.toArrow()["packed"].to_pylist())
        ]
        return lambda weights, leak: sum(
            (bags.sums(weights, leak) for bags in local_bags),
            np.zeros(len(weights) + 2),
        )
    bags_rdd = packed.rdd.map(lambda row: _unpack_bags(row["packed"]))
    return lambda *params: bags_rdd.map(lambda bags: bags.sums(*params)).treeReduce(
        np.add
    )


def _maximise_posterior(
    bags: DataFrame, priors: pa.Table, training: ToxicityTrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights by projected Adam on the noisy-or posterior, and the leak by EM."""
    aggregate_bags = _make_bag_aggregator(bags)
    n_cues = len(priors)
    l1_penalty = priors["doubt"].to_numpy()
    prior_mean = priors["expected"].to_numpy()
    weights, leak = np.full(n_cues, 0.5), 0.05
    first_moment = np.zeros(n_cues)
    second_moment = np.zeros(n_cues)
    for lr in np.linspace(0.3, 0.02, training.steps):
        gradient, (leak_count, n_bags) = np.split(
            aggregate_bags(weights, leak), [n_cues]
        )
        gradient = gradient + (l1_penalty + training.ridge * (weights - prior_mean))
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights = np.maximum(
            weights - lr * first_moment / np.sqrt(second_moment + 1e-12), 0
        )
        # An EM step for the leak, with a weak prior that keeps it positive and small.
        leak = (leak_count + 0.1) / (n_bags + 2)
    return weights, float(leak)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a sentence-level model on the full text of documents labelled 0 or 1 in ``labels``.

    Null labels and ids are ignored, and identical texts are deduplicated. Unless both classes are
    present, the model has no cues and gives every document the same score.
    """
    sampled_labels = bounded_sample(
        deduplicate_labels(labels, label), training.max_documents, "doc_id"
    )
    texts = docs.select("doc_id", F.col("text").cast("string"))
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    examples = materialize(labelled.groupBy("text").agg(F.max("label").alias("label")))
    priors = _select_cues(examples, training)
    cues = priors["cue"].to_numpy().view(np.uint64)
    pack = partial(_pack_bags, cues=HashIndex(cues), pack_bytes=PACK_BYTES)
    bags = materialize(examples.mapInArrow(pack, "packed binary"))
    weights, leak = _maximise_posterior(bags, priors, training)
    return ToxicityModel(cues[weights > 0], weights[weights > 0], leak)


def _extract_sentences(
    texts: pa.Array, sentence_idx: np.ndarray, scores: np.ndarray
) -> list[list[dict]]:
    """Return each text's selected sentences with offsets. ``sentence_idx`` must be ascending."""
    raw, offsets = text_bytes(texts)
    ends = _sentence_ends(np.frombuffer(raw, np.uint8)) + 1
    starts = np.append(0, ends)[sentence_idx]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = [[] for _ in range(len(texts))]
    byte_pos = 0
    char_pos = 0
    for text_idx, start, end, score in zip(
        text_indices, starts, ends[sentence_idx], scores
    ):
        if not spans[text_idx]:
            byte_pos, char_pos = offsets[text_idx], 0
        byte_pos, char_pos = start, char_pos + len(raw[byte_pos:start].decode())
        untrimmed = raw[start:end].decode()
        sentence = untrimmed.strip()
        span_start = char_pos + len(untrimmed) - len(untrimmed.lstrip())
        spans[text_idx].append(
            {
                "start": span_start,
                "end": span_start + len(sentence),
                "score": score,
                "sentence": sentence,
            }
        )
    return spans


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, quote_from: float = 0.25
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``offending`` sentences for each full text.

    ``offending`` lists the sentences scoring at least ``quote_from``, in order, with zero-based
    start and end offsets in code points. Null and empty texts get the low baseline score of a
    document without cues. Rows are processed independently, so duplicates get identical results
    and empty input produces empty output. Other columns, including their nulls, are preserved
    unless they share a name with an output column.
    """
    cues = HashIndex(model.cues)

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, list]:
        text_idx, sentence_idx, cue_idx = _find_cue_occurrences(texts, cues)
        is_first_cue = change_mask(sentence_idx)
        hazards = _hazard(
            np.bincount(np.cumsum(is_first_cue) - 1, model.weights[cue_idx])
        )
        scores = -np.expm1(-hazards)
        is_offending = scores >= quote_from
        doc_hazards = model.leak + np.bincount(
            text_idx[is_first_cue], hazards, len(texts)
        )
        return -np.expm1(-doc_hazards), _extract_sentences(
            texts, sentence_idx[is_first_cue][is_offending], scores[is_offending]
        )

    return with_text_columns(docs, score_texts, SCORES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(wrap_rows(docs, text=F.col("text")), model)
    return unwrap_rows(scored.filter(F.col("score") < threshold))
