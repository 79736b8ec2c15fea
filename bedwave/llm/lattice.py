"""Vectorised token counting for batches of words.

An Aho-Corasick automaton finds every vocabulary piece that occurs in the words. A Viterbi forward
pass over the matches tracks the best score and its token count at each position, without
backpointers. The rules follow unigram tokenizers:

- Ties between paths to a position are broken in favour of the longest final piece.
- An out-of-vocabulary character may be treated as unknown, scored as the minimum score minus ten.
  With byte fallback it counts as one token per UTF-8 byte; otherwise a run of unknowns counts once.
"""

from collections.abc import Iterator, Mapping
from itertools import chain, count, pairwise
from math import inf
from typing import NamedTuple

import numpy as np
from ahocorasick import Automaton

from bedwave.llm.arrays import concat_ranges

_UNKNOWN = 0
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2_097_143


class _LatticeStep(NamedTuple):
    """Lattice positions and the matches ending at each, longest first, in groups of ``counts``."""

    here: np.ndarray
    counts: np.ndarray
    pieces: np.ndarray
    before: np.ndarray

    def first_where(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece id and predecessor of each position's first match set in ``mask``."""
        candidates = np.flatnonzero(mask)
        selected = candidates[
            np.searchsorted(candidates, np.cumsum(self.counts) - self.counts)
        ]
        return self.pieces[selected], self.before[selected]


class _MergeRule:
    """Checks which adjacent pieces a byte-pair encoding (BPE) tokenizer would leave unmerged.

    Exactly one path through a word consists only of such pairs, and it is the BPE segmentation.
    """

    def __init__(self, pieces: list[str], scores: Mapping[str, float]):
        self._pieces = pieces
        self._score = scores.get
        self._histories = {}
        self._asked = np.full(_PAIR_CACHE_SIZE, -1)
        self._answers = np.zeros(_PAIR_CACHE_SIZE, bool)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each BPE step of the piece."""
        if piece not in self._histories:
            symbols, states = list(piece) or [""], []
            while not states or states[-1][0] > -inf:
                scores = [self._score(a + b, -inf) for a, b in pairwise(symbols)] or [
                    -inf
                ]
                i = scores.index(max(scores))
                states.append((scores[i], symbols[0], symbols[-1]))
                symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
            self._histories[piece] = states
        return self._histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        left_states = self._history(left)
        right_states = self._history(right)
        i = 0
        j = 0
        while left and right:
            (left_score, _, suffix), (right_score, prefix, _) = (
                left_states[i],
                right_states[j],
            )
            boundary_score = self._score(suffix + prefix, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -inf:
                break
            i += left_score >= right_score
            j += left_score < right_score
        return right_states[-1][1] == right

    def __call__(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids * len(self._pieces) + right_ids
        pieces = self._pieces
        slots = pairs % _PAIR_CACHE_SIZE
        results = self._answers[slots]
        misses = np.flatnonzero(self._asked[slots] != pairs)
        if len(misses):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            decoded_pairs = (
                divmod(pair, len(pieces)) for pair in unique_pairs.tolist()
            )
            is_unmerged = np.array(
                [self._stay_apart(pieces[a], pieces[b]) for a, b in decoded_pairs]
            )
            results[misses] = is_unmerged[inverse]
            self._asked[slots[misses]], self._answers[slots[misses]] = (
                pairs[misses],
                results[misses],
            )
        return results


class WordTokenCounter:
    """Counts the tokens of normalised words.

    Args:
        scores: the score of each vocabulary piece.
        byte_fallback: whether unknown characters are encoded as byte pieces.
        merges: whether to also count BPE tokens, using the scores as merge priorities.
    """

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool, merges: bool = False
    ):
        pieces = ["", *scores]
        self._scores = np.array(
            [min(scores.values()) - _UNKNOWN_PENALTY, *scores.values()]
        )
        self._lengths = np.array([len(piece) or 1 for piece in pieces])
        self._byte_fallback = byte_fallback
        self._merge_rule = _MergeRule(pieces, scores) if merges else None
        alphabet = set("".join(pieces))
        self._separator = next(
            char for char in map(chr, count(1)) if char not in alphabet
        )
        self._automaton = Automaton()
        for piece_id, piece in enumerate(scores, 1):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def _matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's end position and piece id, ordered by position, longest first."""
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), int)
        ends, piece_ids = matches[::2], matches[1::2]
        is_unknown = np.ones(len(text), bool)
        is_unknown[ends[self._lengths[piece_ids] == 1]] = False
        unknown_positions = np.flatnonzero(is_unknown)
        insert_at = np.searchsorted(ends, unknown_positions, "right")
        return np.insert(ends, insert_at, unknown_positions), np.insert(
            piece_ids, insert_at, _UNKNOWN
        )

    def _sweep(
        self, text: str, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[_LatticeStep]:
        """Yield one lattice step per character offset, vectorised across all words in the text."""
        ends, piece_ids = self._matches(text)
        counts = np.bincount(ends)
        predecessors = ends - self._lengths[piece_ids]
        match_offsets = np.cumsum(counts) - counts
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        for char_offset, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            positions = starts[:n_active] + char_offset
            matches = concat_ranges(match_offsets[positions], counts[positions])
            yield _LatticeStep(
                positions, counts[positions], piece_ids[matches], predecessors[matches]
            )

    def count(self, words: list[str]) -> np.ndarray:
        """Return a row per non-empty word: unigram count, score, and BPE count (0 if disabled)."""
        text = self._separator + self._separator.join(words)
        lengths = np.array(list(map(len, words)))
        ends = np.cumsum(lengths + 1) - 1
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        utf8_sizes = np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
        best_scores = np.zeros(len(text))
        unigram_counts, unigram_last_ids, bpe_counts, bpe_last_ids = np.zeros(
            (4, len(text)), int
        )

        def extend_paths(
            counts: np.ndarray,
            last_ids: np.ndarray,
            step: _LatticeStep,
            mask: np.ndarray,
        ) -> None:
            piece_ids, predecessors = step.first_where(mask)
            if self._byte_fallback:
                unknown_counts = utf8_sizes[step.here]
            else:
                unknown_counts = (last_ids[predecessors] != _UNKNOWN) | (
                    counts[predecessors] == 0
                )
            counts[step.here] = counts[predecessors] + np.where(
                piece_ids == _UNKNOWN, unknown_counts, 1
            )
            last_ids[step.here] = piece_ids

        for step in self._sweep(text, ends - lengths + 1, lengths):
            path_scores = best_scores[step.before] + self._scores[step.pieces]
            best_scores[step.here] = np.maximum.reduceat(
                path_scores, np.cumsum(step.counts) - step.counts
            )
            extend_paths(
                unigram_counts,
                unigram_last_ids,
                step,
                path_scores == np.repeat(best_scores[step.here], step.counts),
            )
            if self._merge_rule:
                is_unmerged = self._merge_rule(bpe_last_ids[step.before], step.pieces)
                extend_paths(bpe_counts, bpe_last_ids, step, is_unmerged)
        return np.column_stack(
            [unigram_counts[ends], best_scores[ends], bpe_counts[ends]]
        )
