"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a
hierarchical softmax over a Huffman tree (Morin and Bengio, 2005), which is exactly normalised and
has a per-token cost proportional to the token's code length.
"""

import heapq
from collections.abc import Iterator

import numpy as np

from bedwave.llm.arrays import lengths_to_offsets


class HuffmanTree:
    """Huffman tree over two or more symbols.

    Each leaf-to-root path is stored as its internal ``nodes`` and branch directions (``turns``).
    """

    def __init__(self, counts: np.ndarray):
        size = len(counts)
        heap = sorted(zip(counts.tolist(), range(size)))
        parent = np.full(2 * size - 1, -1, np.int32)
        signs = np.ones(2 * size - 1, np.float32)
        self.log_odds = np.zeros(size - 1)
        for node in range(size, 2 * size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            parent[left], parent[right], signs[left] = node, node, -1
            self.log_odds[node - size] = np.log(right_count / left_count)
            heapq.heappush(heap, (left_count + right_count, node))

        symbols = np.arange(size)
        node_ids = np.arange(size)
        levels = []
        while len(symbols):
            levels.append((symbols, node_ids))
            has_grandparent = parent[parent[node_ids]] >= 0
            symbols = symbols[has_grandparent]
            node_ids = parent[node_ids[has_grandparent]]
        symbols, node_ids = map(np.concatenate, zip(*levels))
        node_ids = node_ids[np.argsort(symbols, kind="stable")]
        self.nodes = parent[node_ids] - size
        self.turns = signs[node_ids]
        self.depths = np.bincount(symbols).astype(np.int16)
        self.starts = lengths_to_offsets(self.depths)[:-1]

    def deepest_first(self, symbols: np.ndarray) -> np.ndarray:
        """Return indices that sort the symbols by descending depth, as :meth:`climb` requires."""
        return np.argsort(-self.depths.take(symbols), kind="stable")

    def climb(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice of active symbols, their nodes and branch signs, from leaf to root.

        Symbols that have not yet reached the root always form a prefix of the input, so each step
        works on the same small arrays.
        """
        depths = self.depths.take(symbols)
        starts = self.starts.take(symbols)
        for height, n_active in enumerate(
            np.searchsorted(-depths, -np.arange(depths[0])).tolist()
        ):
            offsets = starts[:n_active]
            yield slice(n_active), self.nodes[height:].take(offsets), self.turns[
                height:
            ].take(offsets)


def _inverse_probabilities(logits: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Return the reciprocal of each branch probability, clipped to avoid float32 overflow."""
    return 1 + np.exp(np.minimum(-logits * signs, 88))


def _sum_by_row(
    row_indices: list[np.ndarray], terms: list[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group the terms by row index and return the distinct indices and their sums."""
    is_present = np.zeros(n_rows, bool)
    positions = np.empty(n_rows, np.intp)
    is_present[np.concatenate(row_indices)] = True
    rows = np.flatnonzero(is_present)
    positions[rows] = np.arange(len(rows))
    sums = np.zeros((len(rows), terms[0].shape[1]), terms[0].dtype)
    flat_idx = np.arange(sums.size).reshape(sums.shape)
    for idx, values in zip(row_indices, terms):
        np.add.at(
            sums.ravel(),
            flat_idx.take(positions.take(idx), axis=0).ravel(),
            values.ravel(),
        )
    return rows, sums


class WindowNetwork:
    """Forward and backward passes over parameters stored in one flat vector.

    Each context is a row of symbol ids, with the vocabulary size as the padding id for positions
    outside the text. The last hidden unit is constant and gives each tree node a bias. Biases are
    initialised to the empirical log odds, so the untrained network is the unigram model.
    """

    def __init__(self, tree: HuffmanTree, context_size: int, width: int, seed: int):
        self.tree = tree
        vocab_size = len(tree.depths)
        self._rows = (vocab_size + 1, context_size * width, vocab_size - 1)
        self.parameters = np.zeros(sum(self._rows) * width, np.float32)
        embeddings, projection, node_weights = self._layers()
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        projection[:] = rng.normal(0, len(projection) ** -0.5, projection.shape)
        node_weights[:, -1] = tree.log_odds

    def _layers(self) -> list[np.ndarray]:
        rows, (n_embeddings, _, n_nodes) = (
            self.parameters.reshape(sum(self._rows), -1),
            self._rows,
        )
        return [rows[:n_embeddings], rows[n_embeddings:-n_nodes], rows[-n_nodes:]]

    def _hidden(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings, projection, _ = self._layers()
        inputs = embeddings.take(contexts, axis=0).reshape(
            len(contexts), len(projection)
        )
        hidden = np.clip(inputs @ projection, -1, 1)
        hidden[:, -1] = 1
        return inputs, hidden

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        order = self.tree.deepest_first(targets)
        node_weights = self._layers()[-1]
        hidden = self._hidden(contexts.take(order, axis=0))[1]
        inverse_probs = np.ones(len(targets))
        log_probs = np.empty(len(targets))
        for active, node_ids, signs in self.tree.climb(targets.take(order)):
            logits = np.einsum(
                "ij,ij->i", hidden[active], node_weights.take(node_ids, axis=0)
            )
            inverse_probs[active] *= _inverse_probabilities(logits, signs)
        log_probs[order] = -np.log(inverse_probs)
        return log_probs

    def gradients(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the summed log-probability as (row indices, values)."""
        order, (embeddings, projection, node_weights) = (
            self.tree.deepest_first(targets),
            self._layers(),
        )
        contexts = contexts.take(order, axis=0)
        node_offset = len(embeddings) + len(projection)
        inputs, hidden = self._hidden(contexts)
        hidden_grad = np.zeros_like(hidden)
        width = hidden.shape[1]
        row_indices = []
        row_grads = []
        for active, node_ids, signs in self.tree.climb(targets.take(order)):
            path_weights = node_weights.take(node_ids, axis=0)
            logits = np.einsum("ij,ij->i", hidden[active], path_weights)
            errors = signs / _inverse_probabilities(logits, -signs)
            errors = errors.repeat(width).reshape(-1, width)
            hidden_grad[active] += errors * path_weights
            row_indices.append(node_offset + node_ids)
            row_grads.append(errors * hidden[active])
        hidden_grad *= abs(hidden) < 1
        row_indices += [contexts.ravel(), np.arange(len(embeddings), node_offset)]
        row_grads += [
            (hidden_grad @ projection.T).reshape(-1, width),
            inputs.T @ hidden_grad,
        ]
        return _sum_by_row(row_indices, row_grads, sum(self._rows))


class Adagrad:
    """Row-wise Adagrad: gradient ascent with a decaying learning rate per parameter row."""

    def __init__(self, network: WindowNetwork, width: int, rate: float):
        self._network, self._rate = network, rate
        self._rows = network.parameters.reshape(-1, width)
        self._squares = np.ones(len(self._rows), np.float32)

    def step(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        rows, gradients = self._network.gradients(contexts, targets)
        self._squares[rows] += (
            np.einsum("ij,ij->i", gradients, gradients) / gradients.shape[1]
        )
        gradients *= (self._rate / np.sqrt(self._squares[rows]))[:, None]
        self._rows[rows] = np.add(
            gradients, self._rows.take(rows, axis=0), out=gradients
        )
