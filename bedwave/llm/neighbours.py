"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every row is assigned to a leaf. Leaves are
concatenated and split into shards of bounded size, so a skewed leaf spans multiple shards. Each
query traverses the tree in best-bin-first order and is routed to the shards of the leaves it
probes. The number of probes is calibrated against an exact search on a sample of the queries.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.tasks import num_shuffle_partitions
from bedwave.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    change_mask,
    from_list_array,
    segment_ids,
    concat_ranges,
)
from bedwave.llm.frames import Batches, bounded_sample
from bedwave.llm.kmeans_tree import KMeansTree
from bedwave.sources.storage import materialize

_QUERY_BATCH_SIZE = 256
_SEARCH_RESULT_SCHEMA = (
    "query_id bigint, found array<struct<vec_id:bigint,score:double,leaf:int>>"
)


@dataclass(frozen=True)
class TreeSearchConfig:
    """Index and search settings.

    Attributes:
        recall: target fraction of true neighbours to find. More leaves are probed until the
            calibration queries exceed it by two standard errors.
        calibration_queries: maximum number of queries to search exactly for calibration.
        sample_rows: maximum number of rows to fit the tree on, sampled by id hash.
        branching: maximum number of children per node.
        leaf_size: maximum number of sample rows per leaf.
        shard_rows: approximate number of indexed rows searched per query block in one task.
        block_queries: approximate number of queries per block.
        seed: random seed for k-means.
    """

    recall: float = 0.95
    calibration_queries: int = 256
    sample_rows: int = 65_536
    branching: int = 16
    leaf_size: int = 48
    shard_rows: int = 8192
    block_queries: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class TreeIndex:
    """A fitted tree, the indexed ``rows`` with their leaf and shard, and shard ranges per leaf."""

    tree: KMeansTree
    rows: DataFrame
    first_shards: np.ndarray
    shard_counts: np.ndarray
    dimensions: int


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) for finite, non-zero vectors with an id."""
    typed = rows.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return typed.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dimensions``.

    Missing components count as zero, so dropping the extra ones cannot change an inner product.
    """
    values, offsets = from_list_array(embeddings)
    lengths = np.diff(offsets)
    if (lengths == dimensions).all():
        return values.reshape(-1, dimensions)
    matrix = np.zeros((len(lengths), dimensions))
    columns = concat_ranges(0, lengths)
    in_bounds = columns < dimensions
    matrix[segment_ids(lengths)[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def build_index(
    vectors: DataFrame, config: TreeSearchConfig = TreeSearchConfig()
) -> TreeIndex:
    """Index the rows that pass :func:`filter_valid_vectors`. Duplicate rows count once."""
    vectors = filter_valid_vectors(vectors)
    dimensions = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = (
        bounded_sample(vectors, config.sample_rows, "vec_id")
        .toArrow()
        .sort_by("vec_id")
    )
    tree = KMeansTree(
        _to_matrix(sample["embedding"], dimensions),
        config.branching,
        config.leaf_size,
        config.seed,
    )

    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(embeddings, dimensions)))

    rows = materialize(vectors.withColumn("leaf", assign_leaf("embedding")))
    leaf_counts = rows.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree), np.int64)
    sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
    starts = lengths_to_offsets(sizes)[:-1]
    shard_rows = config.shard_rows

    @F.arrow_udf("bigint")
    def assign_shard(leaves: pa.Array, id_hashes: pa.Array) -> pa.Array:
        leaves = leaves.to_numpy()
        return pa.array(
            (starts[leaves] + id_hashes.to_numpy() % sizes[leaves]) // shard_rows
        )

    rows = rows.withColumn("shard", assign_shard("leaf", F.xxhash64("vec_id")))
    first = starts // shard_rows
    last = (starts + sizes - 1) // shard_rows
    return TreeIndex(tree, rows, first, (last - first + 1) * (sizes > 0), dimensions)


def _route_queries(index: TreeIndex, queries: DataFrame, n_probes: int) -> DataFrame:
    """Return one row per query and target shard, with the ``leaves`` to probe in that shard."""
    tree, dimensions = index.tree, index.dimensions
    first_shards = index.first_shards
    counts = index.shard_counts

    def route_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row, query in enumerate(_to_matrix(batch["embedding"], dimensions)):
                leaves = np.sort(
                    np.fromiter(islice(tree.best_bins(query), n_probes), np.int32)
                )
                shards = concat_ranges(first_shards[leaves], counts[leaves])
                run_starts = np.flatnonzero(change_mask(shards))
                probed_leaves = to_list_array(
                    np.repeat(leaves, counts[leaves]),
                    np.append(run_starts, len(shards)),
                )
                copies = batch.take(np.full(len(run_starts), row))
                yield copies.append_column(
                    "shard", pa.array(shards[run_starts])
                ).append_column("leaves", probed_leaves)

    schema = "vec_id bigint, embedding array<double>, shard bigint, leaves array<int>"
    return queries.mapInArrow(route_batches, schema)


def _first_n_per_group_mask(groups: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the first ``n`` entries per group. ``groups`` must be sorted ascending."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < n


def _candidates(rows: pa.Table, k: int, dimensions: int) -> tuple[np.ndarray, ...]:
    """Return a shard's ids, vectors and leaves, sorted by leaf. Drop rows that cannot rank in the
    top ``k``: duplicate rows, and all but the ``k + 1`` smallest ids among identical vectors.
    """
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_matrix(rows["embedding"], dimensions)
    vector_groups = np.unique(
        vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
    )[1]
    indices = np.lexsort((ids, vector_groups))
    indices = indices[change_mask(vector_groups[indices]) | change_mask(ids[indices])]
    indices = indices[_first_n_per_group_mask(vector_groups[indices], k + 1)]
    indices = indices[np.argsort(leaves[indices], kind="stable")]
    return ids[indices], vectors[indices], leaves[indices]


def _masked_inner_products(
    queries: np.ndarray, probes: pa.Array, vectors: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    """Return each query's inner products with the vectors in its probed leaves, -inf elsewhere."""
    probed_leaves, offsets = from_list_array(probes)
    order = np.argsort(probed_leaves)
    probed_leaves = probed_leaves[order]
    query_indices = segment_ids(np.diff(offsets))[order]
    run_starts = np.flatnonzero(change_mask(probed_leaves))
    starts = leaves.searchsorted(probed_leaves[run_starts])
    ends = leaves.searchsorted(probed_leaves[run_starts], "right")
    products = np.full((len(queries), len(vectors)), -np.inf)
    for (run_start, run_end), start, end in zip(
        pairwise([*run_starts, len(probed_leaves)]), starts, ends
    ):
        rows = query_indices[run_start:run_end]
        products[rows, start:end] = queries[rows] @ vectors[start:end].T
    return products


def _search_shard(
    routes: pa.Table, rows: pa.Table, k: int, dimensions: int
) -> pa.Table:
    ids, vectors, leaves = _candidates(rows, k, dimensions)
    routes = routes if len(ids) else routes[:0]
    query_ids = routes["vec_id"].to_numpy()
    batch_results = [(ids[:0], ids[:0], np.zeros(0))]
    for start in range(0, len(routes), _QUERY_BATCH_SIZE):
        batch = routes.slice(start, _QUERY_BATCH_SIZE)
        queries = _to_matrix(batch["embedding"], dimensions)
        products = _masked_inner_products(queries, batch["leaves"], vectors, leaves)
        products[batch["vec_id"].to_numpy()[:, None] == ids] = -np.inf
        # Rounding error in a matrix product depends on position. Rescore all possible top-k
        # candidates row by row so that identical vectors tie exactly.
        tolerance = np.outer(
            1e-12 * np.abs(queries).sum(axis=1), np.abs(vectors).max(axis=1)
        )
        kth = max(len(ids) - k, 0)
        lower_bound = np.partition(products - tolerance, kth)[:, [kth]]
        query_idx, row_idx = np.nonzero(products + tolerance > lower_bound)
        scores = (queries[query_idx] * vectors[row_idx]).sum(axis=1)
        top_k = np.lexsort((ids[row_idx], -scores, query_idx))[
            _first_n_per_group_mask(query_idx, k)
        ]
        batch_results.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*batch_results))
    neighbours = pa.StructArray.from_arrays(
        [ids[row_idx], scores, leaves[row_idx]], ["vec_id", "score", "leaf"]
    )
    offsets = np.searchsorted(query_idx, np.arange(len(routes) + 1))
    return pa.table(
        {"query_id": query_ids, "found": to_list_array(neighbours, offsets)}
    )


def _search(
    index: TreeIndex, queries: DataFrame, k: int, n_probes: int, blocks: int
) -> DataFrame:
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    routes = _route_queries(index, queries, n_probes).withColumn("block", block)
    rows = index.rows.withColumn(
        "block", F.expr(f"explode(sequence(0L, {blocks - 1}))")
    )
    cogrouped = routes.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block"))
    search = partial(_search_shard, k=k, dimensions=index.dimensions)
    shard_results = cogrouped.applyInArrow(
        lambda routes, rows: search(routes, rows), _SEARCH_RESULT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        shard_results.select("query_id", F.inline("found"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )


def calibrate_leaf_visits(
    index: TreeIndex,
    queries: DataFrame,
    k: int,
    config: TreeSearchConfig = TreeSearchConfig(),
) -> int:
    """Return the minimum number of leaves to probe to reach the target recall on a query sample."""
    sample = bounded_sample(
        filter_valid_vectors(queries), config.calibration_queries, "vec_id"
    )
    sample = materialize(sample.dropDuplicates(["vec_id"]))
    ground_truth = _search(index, sample, k, len(index.tree), blocks=1).toArrow()
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    sample, recalls = sample.toArrow(), []
    for query_id, query in zip(
        sample["vec_id"].to_numpy(), _to_matrix(sample["embedding"], index.dimensions)
    ):
        if len(true_leaves := leaves[query_ids == query_id]):
            hits_per_leaf = np.bincount(true_leaves, minlength=len(index.tree))
            recalls.append(
                np.cumsum(hits_per_leaf[list(index.tree.best_bins(query))])
                / len(true_leaves)
            )
    if not recalls:
        return len(index.tree)
    lower_bound = np.mean(recalls, axis=0) - 2 * np.std(recalls, axis=0) / np.sqrt(
        len(recalls)
    )
    return int(np.argmax(lower_bound >= config.recall)) + 1


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product of the original
    vectors. Ties go to the smaller id. A query with fewer than ``k`` candidates returns them all.

    Rows are skipped if the id is null or the vector is null, all zeros, or has a null or non-finite
    component. Duplicate rows count once, and shorter vectors are zero-padded. The result is empty
    if either input is empty.
    """
    index = build_index(vectors, config)
    # Tree traversal costs far more per byte than Spark expects, so set the partition count explicitly.
    queries = filter_valid_vectors(queries).repartition(
        num_shuffle_partitions(queries), "vec_id"
    )
    queries = materialize(queries.distinct())
    # No leaf is empty, so k + 1 probes find k neighbours besides the query itself.
    n_probes = max(calibrate_leaf_visits(index, queries, k, config), k + 1)
    blocks = queries.count() // config.block_queries + 1
    return _search(index, queries, k, n_probes, blocks).select(
        "query_id", "rank", "vec_id", "score"
    )
