"""Document scoring by masked pseudo-likelihood (Salazar et al., 2020).

A document's score is the sum of each word's log-probability given its left and right context. The
network is trained on the full corpus by parameter averaging: each task trains a replica on its own
partition, and the replicas are then averaged.

Out-of-vocabulary (OOV) words share a single "rare" token, whose probability is distributed among
them by corpus frequency. The probability mass of words seen only once also covers unseen words,
and is distributed by a byte-level spelling model.
"""

import copy
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.joins import can_broadcast, join_lookup, hash_salt
from bedwave.llm.arrays import (
    HashIndex,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from bedwave.llm.frames import (
    Batches,
    wrap_rows,
    chunk_batches,
    sum_partition_vectors,
    unwrap_rows,
    with_text_columns,
)
from bedwave.llm.window_network import Adagrad, HuffmanTree, WindowNetwork
from bedwave.llm.words import WHITESPACE_SPLIT_TABLE, Words, pad_sequences, split_words
from bedwave.sources.storage import materialize

SCORES_SCHEMA = {
    "n_tokens": "bigint",
    "n_spelled": "bigint",
    "log_likelihood": "double",
}

_RARE_WORDS_TYPE = "array<struct<word:bigint,spelled:double>>"
_TOKENS_PER_STEP = 1024
_SCORING_BATCH_TOKENS = 16_384
_WORD_COUNT_BUFFER_SIZE = 4_000_000

# Task memory per tail word: its hash, its score and its index overhead.
_TAIL_WORD_BYTES = 32


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Training hyperparameters for the masked language model.

    Attributes:
        vocabulary: maximum vocabulary size, which bounds the network size. OOV words are predicted
            as "rare" and then scored by frequency, or by spelling if seen fewer than two times.
        reach: number of context words on each side.
        width: dimension of the embeddings and the hidden layer.
        mask_rate: fraction of each document's words masked and predicted per epoch.
        epochs: number of passes over the corpus.
        averagings: training rounds per epoch. Task replicas are averaged after each round.
        learning_rate: initial learning rate.
        seed: random seed for weight initialisation and masking.
    """

    vocabulary: int = 32_768
    reach: int = 2
    width: int = 16
    mask_rate: float = 1.0
    epochs: int = 1
    averagings: int = 2
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: vocabulary, network and byte counts of space-terminated rare words.

    ``tail`` holds every rare ``word`` seen at least twice, with its log relative frequency among
    rare tokens as ``log_share``. ``spelled_share`` is the probability mass of all other rare words.
    """

    vocabulary: HashIndex
    network: WindowNetwork
    reach: int
    spelling: np.ndarray
    spelled_share: float
    tail: DataFrame | None

    def for_tasks(self) -> "MaskedModel":
        """Return a copy without the ``tail`` DataFrame, which cannot be serialised to executors."""
        return replace(self, tail=None)

    def spelling_scores(self, words: Words, selection: np.ndarray) -> np.ndarray:
        """Return each selected word's spelling-model log-probability, given that it is rare."""
        word_bytes, offsets = _get_word_bytes(words, selection)
        byte_log_probs = np.log(self.spelling / self.spelling.sum())
        return np.log(self.spelled_share) + segment_sums(
            byte_log_probs[word_bytes], offsets
        )

    def windows(
        self,
        token_ids: np.ndarray,
        doc_lengths: np.ndarray,
        masked_indices: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield contexts and target ids for the masked positions, in batches of ``batch_size``."""
        padded, starts = pad_sequences(
            token_ids, doc_lengths, self.reach, len(self.vocabulary) + 1
        )
        positions = concat_ranges(starts, doc_lengths)[masked_indices]
        context_offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)
        for start in range(0, len(positions), batch_size):
            batch = positions[start : start + batch_size]
            yield np.column_stack(
                [padded.take(batch + offset) for offset in context_offsets]
            ), padded.take(batch)


def tokenise(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing A-Z. Each run of ASCII punctuation is its own word."""
    return split_words(texts, WHITESPACE_SPLIT_TABLE, marks_apart=True)


def _get_word_bytes(
    words: Words, selection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the space-terminated bytes of the selected words and their offsets."""
    lengths = words.lengths[selection] + 1
    word_bytes = words.folded[concat_ranges(words.starts[selection], lengths)]
    offsets = lengths_to_offsets(lengths)
    word_bytes[offsets[1:] - 1] = ord(" ")
    return word_bytes, offsets


def _count_words(batches: Batches) -> Batches:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "n": counts})

    buffer, n_buffered = [], 0
    for batch in chunk_batches(batches):
        buffer.append(tokenise(batch["text"]).hashes())
        n_buffered += len(buffer[-1])
        if n_buffered >= _WORD_COUNT_BUFFER_SIZE:
            yield count_hashes(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield count_hashes(buffer)


def _init_unigram_model(texts: DataFrame, config: MaskedTrainingConfig) -> MaskedModel:
    """Initialise a unigram model from the most frequent words that occur at least twice."""
    partial_counts = texts.mapInArrow(_count_words, "word bigint, n bigint")
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens = counts.agg(F.sum("n")).first()[0] or 0
    top_words = (
        counts.filter("n > 1")
        .orderBy(F.desc("n"), "word")
        .limit(config.vocabulary)
        .toArrow()
    )
    vocab_hashes = top_words["word"].to_numpy().view(np.uint64)
    vocab_counts = top_words["n"].to_numpy()
    n_rare = max(int(n_tokens - vocab_counts.sum()), 1)
    tail = counts.filter("n > 1")
    if len(vocab_hashes):
        cutoff_hash = top_words["word"][-1].as_py()
        cutoff_count = int(vocab_counts[-1])
        tail = tail.filter(
            (F.col("n") < cutoff_count)
            | ((F.col("n") == cutoff_count) & (F.col("word") > cutoff_hash))
        )
    n_tail = tail.agg(F.sum("n")).first()[0] or 0
    n_spelled = max(n_rare - n_tail, 1)
    tail = tail.select(
        "word", F.log(F.col("n") / (n_tail + n_spelled)).alias("log_share")
    )
    if not len(vocab_hashes):
        # A Huffman tree needs two symbols, so add a placeholder. No real word hashes to zero.
        vocab_hashes = np.zeros(1, np.uint64)
        vocab_counts = np.ones(1, np.int64)
    order = np.argsort(vocab_hashes)
    tree = HuffmanTree(np.append(vocab_counts[order], n_rare))
    network = WindowNetwork(tree, 2 * config.reach, config.width, config.seed)
    vocabulary = HashIndex(vocab_hashes[order])
    spelled_share = n_spelled / (n_tail + n_spelled)
    return MaskedModel(
        vocabulary, network, config.reach, np.ones(256), spelled_share, tail
    )


def _run_training_round(
    model: MaskedModel, texts: DataFrame, config: MaskedTrainingConfig, round_index: int
) -> MaskedModel:
    """Train one replica per partition and average them, weighted by masked token count."""
    model, tail = model.for_tasks(), model.tail

    def train_partition(batches: Batches) -> np.ndarray:
        task = TaskContext.get()
        rng = np.random.default_rng(
            [config.seed, round_index, task.partitionId() if task else 0]
        )
        network = copy.copy(model.network)
        byte_counts = np.zeros(256)
        n_masked = 0
        network.parameters = model.network.parameters.copy()
        optimiser = Adagrad(
            network, config.width, config.learning_rate / (1 + round_index) ** 0.5
        )
        for batch in chunk_batches(batches):
            words = tokenise(batch["text"])
            token_ids = model.vocabulary.find(words.hashes())
            is_rare = token_ids == len(model.vocabulary)
            byte_counts += np.bincount(
                _get_word_bytes(words, is_rare)[0], minlength=256
            )
            masked_indices = np.flatnonzero(
                rng.random(len(token_ids)) < config.mask_rate
            )
            n_masked += len(masked_indices)
            rng.shuffle(masked_indices)
            for window in model.windows(
                token_ids, words.counts, masked_indices, _TOKENS_PER_STEP
            ):
                optimiser.step(*window)
        delta = network.parameters - model.network.parameters
        return np.concatenate([[n_masked], byte_counts, n_masked * delta])

    n_masked, byte_counts, weighted_delta = np.split(
        sum_partition_vectors(texts, train_partition), [1, 257]
    )
    network = copy.copy(model.network)
    network.parameters = (
        network.parameters + weighted_delta / max(n_masked[0], 1)
    ).astype(np.float32)
    return replace(
        model, network=network, spelling=model.spelling + byte_counts, tail=tail
    )


def fit_masked_model(
    docs: DataFrame, config: MaskedTrainingConfig = MaskedTrainingConfig()
) -> MaskedModel:
    """Fit a masked language model on the full text of every document, including duplicates.

    The result is deterministic for the same rows and partitioning. If the corpus has no words, the
    model falls back to spelling for every word.
    """
    texts = docs.select(F.col("text").cast("string"))
    model = _init_unigram_model(texts, config)
    shard = F.pmod(F.xxhash64("text"), F.lit(config.averagings))
    for round_index in range(config.epochs * config.averagings):
        model = _run_training_round(
            model,
            texts.filter(shard == round_index % config.averagings),
            config,
            round_index,
        )
    return model


def _score_documents(docs: DataFrame, model: MaskedModel, tail: pa.Table) -> DataFrame:
    """Add score columns, scoring rare words by frequency if in ``tail`` and by spelling if not."""
    hashes = tail["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    tail_index = HashIndex(hashes[order])
    log_shares = tail["log_share"].to_numpy()[order]

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = tokenise(texts)
        hashes = words.hashes()
        token_ids = model.vocabulary.find(hashes)
        all_indices = np.arange(len(token_ids))
        windows = model.windows(
            token_ids, words.counts, all_indices, _SCORING_BATCH_TOKENS
        )
        log_probs = [model.network.log_probabilities(*window) for window in windows]
        scores = np.concatenate([np.zeros(0), *log_probs])
        is_spelled = token_ids == len(model.vocabulary)
        rare_indices = np.flatnonzero(is_spelled)
        matched, tail_positions = tail_index.matches(hashes[rare_indices])
        scores[rare_indices[matched]] += log_shares[tail_positions]
        is_spelled[rare_indices[matched]] = False
        scores[is_spelled] += model.spelling_scores(words, is_spelled)
        n_spelled = segment_sums(is_spelled, words.bounds, np.int64)
        return words.counts, n_spelled, segment_sums(scores, words.bounds)

    return with_text_columns(docs, score_batch, SCORES_SCHEMA)


def _score_documents_by_join(
    docs: DataFrame, model: MaskedModel, tail: DataFrame
) -> DataFrame:
    """Score all rare words by spelling, then join ``tail`` to substitute frequency-based scores."""

    def extract_rare_words(texts: pa.Array) -> list[pa.Array]:
        words = tokenise(texts)
        hashes = words.hashes()
        rare_indices = np.flatnonzero(
            model.vocabulary.find(hashes) == len(model.vocabulary)
        )
        fields = [
            hashes[rare_indices].view(np.int64),
            model.spelling_scores(words, rare_indices),
        ]
        occurrences = pa.StructArray.from_arrays(fields, ["word", "spelled"])
        return [to_list_array(occurrences, np.searchsorted(rare_indices, words.bounds))]

    text = F.col("text").cast("string")
    digest = F.unhex(F.sha2(text, 256))
    schema = {"rare": _RARE_WORDS_TYPE}
    rare_words = with_text_columns(
        docs.select(text).distinct(), extract_rare_words, schema
    )
    occurrences = materialize(rare_words.select(digest.alias("digest"), "rare"))
    occurrences = occurrences.select("digest", F.inline("rare"))
    adjustments = (
        join_lookup(occurrences, tail, ["word"], "inner", hash_salt("digest"))
        .groupBy("digest")
        .agg(F.count("*").alias("counted"), F.expr("sum(log_share - spelled) AS gain"))
    )
    scored_docs = wrap_rows(
        _score_documents(docs, model, tail.limit(0).toArrow()), digest=digest
    )
    salt = hash_salt("row.doc_id" if "doc_id" in docs.columns else "digest")
    return unwrap_rows(
        join_lookup(scored_docs, materialize(adjustments), ["digest"], "left", salt),
        n_spelled=F.expr("row.n_spelled - coalesce(counted, 0)"),
        log_likelihood=F.expr("row.log_likelihood + coalesce(gain, 0)"),
    )


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score each document by masking and predicting every word of its full text.

    Adds ``n_tokens``, ``n_spelled`` (tokens scored by spelling), ``log_likelihood`` (the sum of
    natural log-probabilities) and per-word ``perplexity``, which is lower for more typical text.
    Text that is null or has no words gets zero tokens, a log-likelihood of 0 and a null perplexity.
    Rows are scored independently, so duplicates get the same result and empty input yields empty
    output. Existing columns with these names are replaced; all others are preserved, including nulls.
    """
    if can_broadcast(model.tail.count() * _TAIL_WORD_BYTES):
        scored_docs = _score_documents(docs, model.for_tasks(), model.tail.toArrow())
    else:
        scored_docs = _score_documents_by_join(docs, model.for_tasks(), model.tail)
    return scored_docs.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )
