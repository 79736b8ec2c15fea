"""MinHash signatures and an inverted-index similarity join over the documents in one task."""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from bedwave.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    segment_ids,
    concat_ranges,
    segment_unique,
    segment_sums,
    splitmix64,
)
from bedwave.llm.words import WHITESPACE_SPLIT_TABLE, shingles, split_words

SKETCH_SCHEMA = {
    "n_shingles": "bigint",
    "fingerprint": "binary",
    "signature": "array<bigint>",
}
SHINGLE_SET_SCHEMA = {**SKETCH_SCHEMA, "shingles": "array<bigint>"}


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and accuracy settings for near-duplicate detection.

    Attributes:
        shingle_words: number of consecutive words per shingle.
        percent: minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        coordinates: MinHash signature length.
        miss_rate: maximum probability that a pair exactly at ``percent`` has too few signature
            collisions to be compared. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_rate: float = 1e-6

    def least_collisions(self) -> int:
        """Return the minimum signature collisions for a candidate pair, from the binomial CDF."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))


def _compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> pa.ListArray:
    """Return each set's MinHash signature. Each key encodes a permutation and its minimum hash."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    multipliers = splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.empty((num_perm, len(starts)), np.uint64)
    permuted = np.empty_like(hashes)
    for multiplier, values in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts, out=values
        )
    keys = splitmix64(min_hashes.T + multipliers).ravel().view(np.int64)
    return to_list_array(keys, lengths_to_offsets(non_empty * num_perm))


def sketch(texts: pa.Array, likeness: SimilarityConfig) -> tuple:
    """Compute the ``SHINGLE_SET_SCHEMA`` columns for each text.

    The fingerprint is a 128-bit digest of the full shingle set.
    """
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    hashes, offsets = segment_unique(
        *shingles(words.hashes(), words.counts, likeness.shingle_words)
    )
    digests = [
        blake2b(hashes[a:b], digest_size=16).digest() for a, b in pairwise(offsets)
    ]
    signatures = _compute_signatures(hashes, offsets, likeness.coordinates)
    return (
        np.diff(offsets),
        digests,
        signatures,
        to_list_array(hashes.view(np.int64), offsets),
    )


class _PostingLists:
    """Inverted index from prefix keys to unvisited documents."""

    def __init__(self, docs: pa.Table):
        self._prefixes, self._bounds = from_list_array(docs["prefix"])
        order = np.argsort(self._prefixes)
        self._keys, self._docs = (
            self._prefixes[order],
            segment_ids(np.diff(self._bounds))[order],
        )
        self.waiting = np.ones(len(docs), bool)

    def skip(self, visited: np.ndarray) -> None:
        """Remove visited documents from the index so that later merges exclude them."""
        self.waiting[visited] = False
        is_unvisited = self.waiting[self._docs]
        self._keys, self._docs = self._keys[is_unvisited], self._docs[is_unvisited]

    def merge(self, doc: int) -> np.ndarray:
        """Return the unvisited documents that share a posting list with ``doc``."""
        prefix = self._prefixes[self._bounds[doc] : self._bounds[doc + 1]]
        starts = self._keys.searchsorted(prefix)
        ends = self._keys.searchsorted(prefix, "right")
        return np.flatnonzero(
            np.bincount(self._docs[concat_ranges(starts, ends - starts)])
        )


class _ShingleSets:
    """Shingle sets for exact Jaccard comparison of one document against many candidates."""

    def __init__(self, docs: pa.Table):
        hashes, self._bounds = from_list_array(docs["shingles"])
        unique_hashes, self._members = np.unique(hashes, return_inverse=True)
        self._sizes = np.diff(self._bounds)
        self._marked = np.zeros(len(unique_hashes), bool)

    def similar(
        self, doc: int, candidates: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        size = self._sizes[doc]
        sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(size, sizes) >= threshold_pct * np.maximum(size, sizes)
        ]
        if not len(candidates):
            return candidates
        doc_shingles = self._members[self._bounds[doc] : self._bounds[doc + 1]]
        sizes = self._sizes[candidates]
        self._marked[doc_shingles] = True
        is_shared = self._marked[
            self._members[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marked[doc_shingles] = False
        overlap = segment_sums(is_shared, lengths_to_offsets(sizes), np.int64)
        return candidates[100 * overlap >= threshold_pct * (size + sizes - overlap)]


def find_component_roots(
    docs: pa.Table, min_collisions: int, threshold_pct: int
) -> np.ndarray:
    """Return the minimum ``label`` in each document's connected component.

    Documents that share a label are already known to be connected. Components are expanded by
    breadth-first search: each document gets candidates from its prefix's posting lists, filters
    them by signature collisions, and verifies the rest by exact Jaccard similarity. Visited
    documents are skipped, so a cluster of near-duplicates costs about one comparison per document.
    """
    labels = docs["label"].to_numpy()
    signatures = from_list_array(docs["signature"])[0].reshape(len(docs), -1)
    postings = _PostingLists(docs)
    shingle_sets = _ShingleSets(docs)
    roots = labels.copy()

    def visit(doc_indices: np.ndarray | int) -> list[int]:
        visited = np.flatnonzero(np.isin(labels, labels[doc_indices]))
        postings.skip(visited)
        return visited.tolist()

    while postings.waiting.any():
        component = visit(postings.waiting.argmax())
        for doc in component:
            if not postings.waiting.any():
                break
            candidates = postings.merge(doc)
            collisions = (signatures[candidates] == signatures[doc]).sum(axis=1)
            matches = shingle_sets.similar(
                doc, candidates[collisions >= min_collisions], threshold_pct
            )
            if len(matches):
                component.extend(visit(matches))
        roots[component] = labels[component].min()
    return roots
