"""Group near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Index each document by every (coordinate, value) pair in its signature. Prune documents that
   collide in fewer coordinates than the match threshold, since they cannot match anything.
2. Deduplicate identical shingle sets, keeping one representative each.
3. Sort each representative's posting lists by ascending length. Two documents that meet the
   threshold share a list in both their prefixes, so the longest lists are never merged.
4. Group the lists by their most central document, the *head*, and merge them in blocks of bounded
   size (:func:`bedwave.llm.minhash.find_component_roots`). The head is replicated to every block,
   which connects a large group of near-duplicates in linear time.
5. Compare members not connected to the head against all of that head's blocks, so that blocking
   loses no matches. Tasks return connected components, never pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.components import connected_components
from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.llm.arrays import to_list_array, change_mask, from_list_array, segment_ids
from bedwave.llm.frames import Batches, filter_by_doc_ids, with_text_columns
from bedwave.llm.minhash import (
    SHINGLE_SET_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    find_component_roots,
    sketch,
)
from bedwave.sources.storage import materialize

_POSTINGS_PER_SHARD = 250_000

# When sizing a block, this many shingles count as one additional document.
_SHINGLES_PER_SLOT = 2000


def _pack_postings(batches: Batches, shards: int) -> Batches:
    """Partition each batch's postings by key, emitting one row of arrays per shard.

    Each batch emits at most two postings per key, so a hot key cannot skew a shard. The remaining
    documents with that key are already known to collide and are distributed evenly across the rows.
    """
    for batch in batches:
        keys, offsets = from_list_array(batch["signature"])
        order = np.argsort(keys)
        keys = keys[order]
        ids = batch["doc_id"].to_numpy()[segment_ids(np.diff(offsets))[order]]
        within_cap = np.ones(len(keys), bool)
        within_cap[2:] = keys[2:] != keys[:-2]
        keys, ids, colliding = keys[within_cap], ids[within_cap], ids[~within_cap]
        shard_ids = (keys >> 33) * shards >> 31
        shard_offsets = np.append(np.flatnonzero(change_mask(shard_ids)), len(keys))
        colliding_offsets = np.linspace(
            0, len(colliding), len(shard_offsets), dtype=np.int64
        )
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_offsets[:-1]],
                "keys": to_list_array(keys, shard_offsets),
                "ids": to_list_array(ids, shard_offsets),
                "colliding": to_list_array(colliding, colliding_offsets),
            }
        )


def _find_colliding_postings(shard: pa.Table) -> pa.Table:
    keys, ids, colliding = (
        from_list_array(shard[name])[0] for name in ("keys", "ids", "colliding")
    )
    _, key_indices, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    return pa.table(
        {"doc_id": np.concatenate([ids[key_counts[key_indices] > 1], colliding])}
    )


def _select_representatives(
    sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Select the lowest-id document for each shingle set that meets the collision threshold."""
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    num_shards = eligible.count() * likeness.coordinates // _POSTINGS_PER_SHARD + 1
    packed = eligible.select("doc_id", "signature").mapInArrow(
        partial(_pack_postings, shards=num_shards),
        "shard bigint, keys array<bigint>, ids array<bigint>, colliding array<bigint>",
    )
    collisions = packed.groupBy("shard").applyInArrow(
        _find_colliding_postings, "doc_id bigint"
    )
    counts = collisions.groupBy("doc_id").agg(F.count("*").alias("collisions"))
    candidates = materialize(
        counts.filter(F.col("collisions") >= likeness.least_collisions())
    )
    grouped = join_lookup(eligible, candidates, ["doc_id"], "inner", F.lit(0)).groupBy(
        "fingerprint"
    )
    first_doc = F.min(F.struct("doc_id", "n_shingles", "collisions", "signature"))
    return materialize(
        grouped.agg(first_doc.alias("first")).select("fingerprint", "first.*")
    )


def _members(representatives: DataFrame, min_collisions: int) -> DataFrame:
    """Return one row per representative and ``head``, with its ``prefix`` keys for that head."""
    postings = representatives.withColumn("key", F.explode("signature")).drop(
        "signature"
    )
    head_id = F.min(F.struct(-F.col("collisions"), "doc_id"))["doc_id"]
    posting_lists = postings.groupBy("key").agg(
        F.count("*").alias("length"), head_id.alias("head")
    )
    # Materialize so neither join side is an aggregate, which lets AQE split skewed partitions.
    shared_lists = materialize(posting_lists.filter("length > 1"))
    prefix_lists = (
        postings.join(shared_lists.hint("merge"), "key")
        .groupBy("fingerprint", "doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "key", "head"))).alias(
                "lists"
            )
        )
        .filter(F.size("lists") >= min_collisions)
        .withColumn(
            "lists", F.slice("lists", 1, F.size("lists") - (min_collisions - 1))
        )
    )
    with_heads = prefix_lists.withColumn(
        "head", F.explode(F.array_distinct("lists.head"))
    )
    prefix = F.filter("lists", lambda entry: entry["head"] == F.col("head"))["key"]
    return with_heads.select(
        "head", "fingerprint", "doc_id", "n_shingles", prefix.alias("prefix")
    )


def _num_blocks(condition: Column, block_docs: int) -> Column:
    """Compute the number of blocks needed for a head's members that satisfy ``condition``."""
    weight = F.when(condition, _SHINGLES_PER_SLOT + F.col("n_shingles")).otherwise(0)
    return F.ceil(F.sum(weight) / (_SHINGLES_PER_SLOT * block_docs))


def _hash_block_id(blocks: str) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.col(blocks))


def _link_tiles(
    assignments: DataFrame, shingle_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find connected components by merging the posting lists within each ``tile`` of a head.

    Each row gets the ``root`` of its local component, and is ``settled`` if that contains the head.
    """
    min_collisions = likeness.least_collisions()
    passthrough_cols = ["head", "fingerprint", "n_shingles", "prefix", "label"]

    def link_tile(tile: pa.Table) -> pa.Table:
        roots = find_component_roots(tile, min_collisions, likeness.percent)
        is_settled = np.isin(
            roots, roots[tile["label"].to_numpy() == tile["head"].to_numpy()]
        )
        return pa.table(
            {name: tile[name] for name in passthrough_cols}
            | {"root": roots, "settled": is_settled}
        )

    tiles = assignments.select("head", "tile", "label", "prefix", "fingerprint")
    tiles = tiles.join(shingle_sets, "fingerprint").groupBy("head", "tile")
    return tiles.applyInArrow(
        link_tile,
        "head bigint, fingerprint binary, n_shingles bigint, prefix array<bigint>, "
        "label bigint, root bigint, settled boolean",
    )


def _build_intra_block_tiles(
    members: DataFrame, skewed_heads: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Assign each member to one block and replicate each skewed head to all of its blocks."""
    with_block_counts = join_lookup(
        members, skewed_heads, ["head"], "left", hash_salt("fingerprint")
    )
    assignments = with_block_counts.withColumn(
        "tile", F.coalesce(_hash_block_id("blocks"), F.lit(0))
    )
    heads = skewed_heads.join(
        representatives, F.col("head") == F.col("doc_id")
    ).withColumns(
        {
            "prefix": F.col("signature"),
            "tile": F.expr("explode(sequence(0, blocks - 1))"),
        }
    )
    return assignments.unionByName(heads.select(assignments.columns)).withColumnRenamed(
        "doc_id", "label"
    )


def _build_cross_block_tiles(
    linked: DataFrame, skewed_heads: DataFrame, block_docs: int
) -> DataFrame:
    """Build tiles that compare each unsettled member of a skewed head with all its other members.

    Unsettled members (those not yet connected to the head) go in the first blocks and settled ones
    in the rest. Each tile pairs two blocks, at least one of which is unsettled.
    """
    is_settled = F.col("settled")
    salt = hash_salt("fingerprint")
    block_counts = linked.groupBy("head").agg(
        _num_blocks(~is_settled, block_docs).alias("open_blocks"),
        _num_blocks(is_settled, block_docs).alias("settled_blocks"),
    )
    pending_heads = materialize(
        block_counts.filter("open_blocks > 0").join(skewed_heads, "head", "left_semi")
    )
    settled_block_id = F.col("open_blocks") + _hash_block_id("settled_blocks")
    num_partners = F.col("open_blocks") + F.when(is_settled, 0).otherwise(
        F.col("settled_blocks")
    )
    assignments = join_lookup(
        linked, pending_heads, ["head"], "inner", salt
    ).withColumns(
        {
            "label": F.when(is_settled, F.col("head")).otherwise(F.col("root")),
            "block": F.when(is_settled, settled_block_id).otherwise(
                _hash_block_id("open_blocks")
            ),
            "partner": F.explode(F.sequence(F.lit(0), num_partners - 1)),
        }
    )
    lower = F.least("block", "partner")
    upper = F.greatest("block", "partner")
    return assignments.withColumn("tile", upper * F.col("open_blocks") + lower)


def _merge_connected_groups(groups: DataFrame) -> DataFrame:
    """Merge groups that share a ``label``, using the minimum ``doc_id`` as the component id."""
    groups = materialize(groups.distinct())
    min_roots = groups.groupBy("label").agg(F.min("root").alias("node"))
    edges = groups.join(min_roots, "label").selectExpr("node", "root AS other")
    components = connected_components(edges)
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("first"))
    )
    relabeled = materialize(
        join_lookup(components, min_nodes, ["component"], "inner", hash_salt("node"))
    )
    return join_lookup(
        min_roots, relabeled, ["node"], "left", hash_salt("label")
    ).select(
        F.col("label").alias("doc_id"),
        F.coalesce("first", "node").alias("component_id"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_docs: int = 500,
) -> DataFrame:
    """Group documents into connected components by shingle set similarity.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Every match is verified on the
    full shingle sets. A task compares at most two blocks of about ``block_docs`` documents, fewer
    if the documents are long; this setting does not affect the result.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in the group) and ``kept`` (whether the two ids are equal).
    Texts are not truncated. Text that is null or has no words matches nothing. A row with a null id
    also matches nothing, and is kept with a null component. Other columns are ignored, and empty
    input gives empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketch_fn = partial(sketch, likeness=likeness)
    sketches = materialize(
        with_text_columns(texts, sketch_fn, SKETCH_SCHEMA).drop("text")
    )
    representatives = _select_representatives(sketches, likeness)
    members = materialize(_members(representatives, likeness.least_collisions()))
    block_counts = members.groupBy("head").agg(
        _num_blocks(F.lit(True), block_docs).alias("blocks")
    )
    skewed_heads = materialize(block_counts.filter("blocks > 1"))

    candidates = filter_by_doc_ids(
        texts, members.select("doc_id").union(skewed_heads.select("head")), "left_semi"
    )
    shingle_sets = with_text_columns(candidates, sketch_fn, SHINGLE_SET_SCHEMA).select(
        *SHINGLE_SET_SCHEMA
    )
    shingle_sets = materialize(shingle_sets.dropDuplicates(["fingerprint"]))
    intra_block = _link_tiles(
        _build_intra_block_tiles(members, skewed_heads, representatives),
        shingle_sets,
        likeness,
    )
    intra_block = materialize(intra_block)
    cross_block = _link_tiles(
        _build_cross_block_tiles(intra_block, skewed_heads, block_docs),
        shingle_sets,
        likeness,
    )
    components = _merge_connected_groups(
        intra_block.union(cross_block).select("label", "root")
    )

    component_lookup = representatives.join(components, "doc_id", "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    df = join_lookup(
        sketches,
        materialize(component_lookup),
        ["fingerprint"],
        "left",
        hash_salt("doc_id"),
    )
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")
    )
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return df.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as kept, with all their columns.

    Rows that share a ``doc_id`` are either all kept or all dropped.
    """
    return filter_by_doc_ids(
        docs, near_duplicate_groups(docs, likeness).filter("NOT kept"), "left_anti"
    )
