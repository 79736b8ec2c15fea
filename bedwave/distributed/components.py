"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.sources.storage import materialize, scratch_folder
from bedwave.sources.tables import write_table


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return edges_df.filter("node != other").selectExpr(both_directions).distinct()


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader from itself and its neighbours by lowest seeded hash.

    With an odd seed, a leaf node always selects its neighbour, which contracts a star in one step.
    """
    node_rank, neighbour_rank = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("name"))
        for name in ("node", "other")
    )
    leader = F.min(F.least(node_rank, neighbour_rank))["name"]
    if seed % 2:
        leader = F.when(F.count("*") == 1, F.min("other")).otherwise(leader)
    return edges_df.groupBy("node").agg(leader.alias("component"))


def _relabel_and_reverse_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each ``node`` with its leader and reverse the edges."""
    joined_df = join_lookup(edges_df, leaders_df, ["node"], "inner", hash_salt("other"))
    return joined_df.selectExpr("other AS node", "component AS other")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each node of the (``node``, ``other``) edges.

    Self-loops are ignored, and the ID is an arbitrary member of the component. Each iteration
    merges nodes into a neighbour, shrinking the graph by a constant fraction on average, so even
    a long chain takes a logarithmic number of iterations. The result is materialized.
    """
    leader_dfs = []
    with scratch_folder(edges_df.sparkSession, "components") as scratch_dir:
        # Write tables, as checkpoints would propagate a size estimate that each iteration multiplies.
        edges_df = write_table(_symmetrize_edges(edges_df), f"{scratch_dir}/0")
        while not leader_dfs or not edges_df.isEmpty():
            leaders_df = materialize(_select_leaders(edges_df, seed=len(leader_dfs)))
            leader_dfs.append(leaders_df)
            contracted_df = _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges_df, leaders_df).distinct(), leaders_df
            )
            edges_df = write_table(
                _symmetrize_edges(contracted_df), f"{scratch_dir}/{len(leader_dfs)}"
            )

    components_df = leader_dfs.pop()
    for leaders_df in reversed(leader_dfs):
        mapping_df = components_df.toDF("component", "merged_into")
        joined_df = join_lookup(
            leaders_df, mapping_df, ["component"], "left", hash_salt("node")
        )
        final_component = F.coalesce("merged_into", "component").alias("component")
        components_df = materialize(joined_df.select("node", final_component))
    return components_df
