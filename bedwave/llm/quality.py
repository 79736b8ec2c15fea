"""Quality classifier using calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each task sums the
normal equations of its labelled rows, so training uses every label but only solves a fixed-size
system. Isotonic regression on leave-one-out scores converts ridge scores to probabilities.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.llm.arrays import (
    to_list_array,
    change_mask,
    from_list_array,
    segment_unique,
    segment_sums,
)
from bedwave.llm.frames import (
    Batches,
    deduplicate_labels,
    sum_partition_vectors,
    with_text_columns,
)
from bedwave.llm.words import WHITESPACE_SPLIT_TABLE, shingles, split_words
from bedwave.sources.storage import materialize

_SYMBOLS = "#$%&*+/<=>@\\^_`{|}~"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()[]-",
    _SYMBOLS,
    "\n",
)
_BYTE_CLASS_MASK = np.array(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _BYTE_CLASSES]
).T
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_N_STATISTICS = len(_BYTE_CLASSES) + 9

_ROW_BATCH_SIZE = 2048

# Ridge scores are rounded to this many decimals and grouped for calibration.
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters.

    Attributes:
        frequencies: number of random frequencies, each giving a sine and a cosine feature.
        bandwidth: kernel bandwidth, in standard deviations of the statistics.
        ridge: L2 penalty on the coefficients.
        seed: random seed for sampling the frequencies.
    """

    frequencies: int = 256
    bandwidth: float = 5.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random Fourier features that approximate a Gaussian kernel, plus a constant bias term."""

    centre: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted ridge model and its calibration points, in ascending order."""

    features: FourierFeatureMap
    coefficients: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text: length, byte and word class ratios, and repetition.

    Ratios are square-root transformed to separate small values from zero.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    histograms = np.array(
        [
            np.bincount(words.raw[a : b - 1], minlength=256)
            for a, b in pairwise(words.byte_bounds)
        ]
    )
    byte_freqs = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.bounds) / n_words

    def duplicate_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(offsets - segment_unique(values, offsets)[1]) / n_words

    repeats_previous = ~change_mask(hashes)
    repeats_previous[words.bounds[words.bounds < len(hashes)]] = False
    ratios = [
        byte_freqs @ _BYTE_CLASS_MASK,
        mean_per_word(words.lengths <= 3),
        mean_per_word(words.lengths >= 20),
        mean_per_word(~_IS_LETTER[words.raw[words.starts]]),
        mean_per_word(repeats_previous),
        duplicate_ratio(hashes, words.bounds),
        duplicate_ratio(*shingles(hashes, words.counts, 3)),
    ]
    entropy = -(byte_freqs * np.log(np.maximum(byte_freqs, 1e-300))).sum(axis=1)
    log_sizes = np.log1p([words.counts, mean_per_word(words.lengths)]).T
    return np.column_stack([np.sqrt(np.column_stack(ratios)), entropy, log_sizes])


def _statistics_column(texts: pa.Array) -> list[pa.Array]:
    offsets = np.arange(len(texts) + 1) * _N_STATISTICS
    return [to_list_array(document_statistics(texts).ravel(), offsets)]


def _iter_labelled_batches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            chunk = batch.slice(start, _ROW_BATCH_SIZE)
            yield from_list_array(chunk["statistics"])[0].reshape(
                len(chunk), -1
            ), chunk["label"].to_numpy()


def _fit_fourier_map(
    examples: DataFrame, config: QualityTrainingConfig
) -> FourierFeatureMap:
    columns = [F.col("statistics")[index] for index in range(_N_STATISTICS)]
    moments = examples.select(
        F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    )
    mean, std = np.nan_to_num(np.array(moments.first(), float))
    samples = np.random.default_rng(config.seed).normal(
        size=(len(mean), config.frequencies)
    )
    # Floor the standard deviation so that a statistic with low training variance cannot dominate.
    return FourierFeatureMap(
        mean, samples / (config.bandwidth * np.maximum(std, 0.05)[:, None])
    )


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> tuple[np.ndarray, np.ndarray]:
    n_features = 2 * feature_map.frequencies.shape[1] + 1

    def aggregate_partition(batches: Batches) -> np.ndarray:
        system = np.zeros((n_features, n_features + 1))
        for statistics, labels in _iter_labelled_batches(batches):
            features = feature_map(statistics)
            system += np.column_stack([features.T @ features, labels @ features])
        return system.ravel()

    system = sum_partition_vectors(examples, aggregate_partition).reshape(
        n_features, n_features + 1
    )
    return system[:, :-1], system[:, -1]


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on ascending scores; return pool endpoints and positive rates."""
    pools = []
    for last, (positive, count) in enumerate(zip(positives.tolist(), counts.tolist())):
        first = last
        while pools and pools[-1][2] * count >= positive * pools[-1][3]:
            first, _, prev_positive, prev_count = pools.pop()
            positive, count = positive + prev_positive, count + prev_count
        pools.append((first, last, positive, count))
    points = {end: positive / count for *ends, positive, count in pools for end in ends}
    return scores[list(points)], np.array(list(points.values()))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a quality model on the full text of every document labelled 0 or 1 in ``labels``.

    Rows with a null label or id are ignored, and duplicate documents are not deduplicated. With no
    training examples, the model scores every document 0.5.
    """
    doc_stats = with_text_columns(
        docs.select("doc_id", "text"),
        _statistics_column,
        {"statistics": "array<double>"},
    )
    examples = doc_stats.join(deduplicate_labels(labels, label_col), "doc_id").select(
        "statistics", "label"
    )
    examples = materialize(examples)
    feature_map = _fit_fourier_map(examples, config)
    gram, moments = _build_normal_equations(examples, feature_map)
    # Avoid LU factorisation: it can deadlock OpenBLAS in a process that has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + config.ridge) @ eigenvectors.T
    coefficients = inverse @ moments

    def score_leave_one_out(batches: Batches) -> Batches:
        for statistics, y_true in _iter_labelled_batches(batches):
            features = feature_map(statistics)
            leverage = np.einsum("ij,ij->i", features @ inverse, features)
            scores = (features @ coefficients - leverage * y_true) / (1 - leverage)
            yield pa.record_batch(
                {"score": scores.round(_SCORE_DECIMALS), "label": y_true}
            )

    by_score = examples.mapInArrow(
        score_leave_one_out, "score double, label int"
    ).groupBy("score")
    score_counts = by_score.agg(F.sum("label"), F.count("*")).toArrow().sort_by("score")
    if not len(score_counts):
        return QualityModel(feature_map, coefficients, np.zeros(1), np.full(1, 0.5))
    calibration = fit_isotonic(*(column.to_numpy() for column in score_counts.columns))
    return QualityModel(feature_map, coefficients, *calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each full text, adding ``ridge_score`` and a calibrated ``score`` between 0 and 1.

    A null text is treated as empty, with all-zero statistics. Rows are scored independently, so
    duplicates get the same score and empty input gives empty output. Use ``ridge_score`` to break
    ties in ``score``. Other columns, including their nulls, are preserved unless an added column
    has the same name.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ridge_scores = model.features(document_statistics(texts)) @ model.coefficients
        return ridge_scores, np.interp(
            ridge_scores, model.ridge_scores, model.probabilities
        )

    return with_text_columns(
        docs, score_batch, {"ridge_score": "double", "score": "double"}
    )
