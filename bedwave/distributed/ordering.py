"""Running aggregates, runs and medians over keys that may be too large for one window partition.

Each key's rows are range-partitioned into ordered *slices*. Window functions run within each
slice, and only one or two rows per slice pass through a window over the whole key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bedwave.distributed.tasks import is_large, num_shuffle_partitions
from bedwave.sources.storage import materialize

SLICE_COL = "slice_no"
RUN_COL = "run_no"
_SLICE_PARTITION_COL = "slice_place"

MergeFn = Callable[[str], Column]
ContinuationPredicate = Callable[[Callable[[str], Column]], Column]


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``SLICE_COL`` by range partitioning, which balances slices regardless of key skew.

    Rows that tie on ``keys`` and ``order_by`` share a slice, so break or aggregate large ties
    first. Range boundaries are sampled, so materialize the result before reusing it. The number
    of slices scales with the input to keep their size bounded.
    """
    partition_args = [num_shuffle_partitions(df)] if is_large(df) else []
    return df.repartitionByRange(*partition_args, *keys, *order_by).withColumn(
        SLICE_COL, F.spark_partition_id()
    )


def with_global_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based index in the given order, with one shuffle. The result is materialized."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        SLICE_COL: F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_cols))
    # IDs are consecutive within a partition. Only one row per partition is collected.
    partition_stats = (
        indexed_df.groupBy(SLICE_COL).agg(F.min(output_col), F.count("*")).collect()
    )
    offsets, n_preceding = [0], 0
    for partition_id, first_id, count in sorted(partition_stats):
        offsets += [0] * (partition_id + 1 - len(offsets))
        offsets[partition_id], n_preceding = n_preceding - first_id, n_preceding + count
    offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE_COL}]"
    )
    return indexed_df.withColumn(output_col, F.col(output_col) + offset).drop(SLICE_COL)


def _repartition_by_slice(
    sliced_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Repartition by key and slice, returning the DataFrame and its window partition columns.

    A key's slices go to consecutive partitions, because hashing them would cause collisions.
    """
    partition_id = F.pmod(
        F.hash(F.lit(0), *keys).cast("bigint") + F.col(SLICE_COL), F.lit(2**31)
    ).cast("int")
    assigned_df = sliced_df.withColumn(_SLICE_PARTITION_COL, partition_id)
    return assigned_df.repartitionById(
        num_shuffle_partitions(sliced_df), _SLICE_PARTITION_COL
    ), [_SLICE_PARTITION_COL, SLICE_COL, *keys]


def with_sliced_running_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key window aggregates to rows that already have a stable ``SLICE_COL``.

    Each mapping pairs an output column name with the expression to aggregate.

    Args:
        sums: running sums over the preceding rows; 0 in the first row.
        maxima: running maxima over the preceding rows; null in the first row.
        totals: sums over all rows of the key.
        minima: minima over all rows of the key.
    """
    sums, maxima, totals, minima = sums or {}, maxima or {}, totals or {}, minima or {}
    input_exprs = {**sums, **maxima, **totals, **minima}
    merges = dict.fromkeys(input_exprs, F.sum) | dict.fromkeys(maxima, F.max)
    merges |= dict.fromkeys(minima, F.min)
    df = sliced_df.withColumns(input_exprs)

    def build_window_aggs(window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            name: merge_fn(name).over(
                full_frame if name in totals or name in minima else preceding_frame
            )
            for name, merge_fn in merges.items()
        }

    # A seed row at the start of each slice carries the aggregates from the key's other slices.
    slice_aggs_df = df.groupBy(*keys, SLICE_COL).agg(*_build_merge_exprs(merges))
    seed_exprs = build_window_aggs(Window.partitionBy(*keys).orderBy(SLICE_COL))
    seed_exprs |= {name: seed_exprs[name] - F.zeroifnull(name) for name in totals}
    seeds_df = slice_aggs_df.withColumns({**seed_exprs, "is_seed": F.lit(True)})

    seeded_df, partition_cols = _repartition_by_slice(
        df.unionByName(seeds_df, allowMissingColumns=True), keys
    )
    running_exprs = build_window_aggs(
        Window.partitionBy(partition_cols).orderBy(F.desc("is_seed"), *order_by)
    )
    running_exprs |= {name: F.coalesce(running_exprs[name], F.lit(0)) for name in sums}
    return (
        seeded_df.withColumns(running_exprs)
        .filter("is_seed IS NULL")
        .drop("is_seed", _SLICE_PARTITION_COL)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    **aggregates: Mapping[str, Column],
) -> DataFrame:
    """Assign slices and apply :func:`with_sliced_running_aggregates`, keeping ``SLICE_COL``."""
    sliced_df = materialize(assign_range_slices(df, keys, order_by))
    return with_sliced_running_aggregates(sliced_df, keys, order_by, **aggregates)


def _build_merge_exprs(merges: Mapping[str, MergeFn]) -> list[Column]:
    return [merge_fn(name).alias(name) for name, merge_fn in merges.items()]


def _run_number(window: WindowSpec, continues: ContinuationPredicate) -> Column:
    start_flag = F.when(continues(lambda name: F.lag(name).over(window)), 0).otherwise(
        1
    )
    return F.sum(start_flag).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def find_runs(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues: ContinuationPredicate,
    merges: Mapping[str, MergeFn],
    keep: Column | None = None,
) -> DataFrame:
    """Aggregate each run of a key's consecutive rows into one row (gaps and islands).

    ``SLICE_COL`` and ``RUN_COL`` give the order of the resulting runs.

    Args:
        continues: takes a function that returns a column of the previous row, and returns whether
            the current row continues that row's run. Also evaluated on partially merged runs.
        merges: the aggregate function for each output column, such as ``F.sum``.
        keep: a filter on completed runs; most rejected runs are dropped before the next shuffle.
    """
    keep = F.lit(True) if keep is None else keep
    df, partition_cols = _repartition_by_slice(sliced_df, keys)
    slice_window = Window.partitionBy(partition_cols)
    numbered_df = df.withColumn(
        RUN_COL, _run_number(slice_window.orderBy(*order_by), continues)
    )
    partial_runs_df = numbered_df.groupBy(*partition_cols, RUN_COL).agg(
        *_build_merge_exprs(merges)
    )

    # Only a slice's first and last runs can cross its boundaries; spread the rest across partitions.
    is_interior = (F.col(RUN_COL) > F.min(RUN_COL).over(slice_window)) & (
        F.col(RUN_COL) < F.max(RUN_COL).over(slice_window)
    )
    partial_runs_df = partial_runs_df.withColumn(
        "inside", F.when(is_interior, F.concat_ws(":", SLICE_COL, RUN_COL))
    )
    partial_runs_df = partial_runs_df.filter(F.col("inside").isNull() | keep)
    merged_run_number = _run_number(
        Window.partitionBy("inside", *keys).orderBy(SLICE_COL, RUN_COL),
        lambda lag: (lag(SLICE_COL) != F.col(SLICE_COL)) & continues(lag),
    )
    grouped_runs = partial_runs_df.withColumn("stitched", merged_run_number).groupBy(
        "inside", *keys, "stitched"
    )
    position_aggs = [
        F.min(SLICE_COL).alias(SLICE_COL),
        F.min_by(RUN_COL, SLICE_COL).alias(RUN_COL),
    ]
    return (
        grouped_runs.agg(*position_aggs, *_build_merge_exprs(merges))
        .filter(keep)
        .drop("inside", "stitched")
    )


def number_runs(runs_df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add ``output_col``, numbering the runs from :func:`find_runs` from 1 within each key."""
    numbered_df = with_sliced_running_aggregates(
        materialize(runs_df), keys, [RUN_COL], sums={output_col: F.lit(1)}
    )
    return numbered_df.withColumn(output_col, F.col(output_col) + 1)


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each key's interpolated median of non-null values as ``output_col``. NaN sorts last.

    Spark's ``median`` holds all distinct values of a key in one task's memory. This instead
    counts them, ranks them across slices, and keeps only the one or two middle values.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count = F.col("count")
    ranked_df = with_running_aggregates(
        counts_df, keys, [value_col], sums={"n_below": count}, totals={"n_all": count}
    )
    middle_df = ranked_df.filter(
        "2 * n_below <= n_all AND 2 * (n_below + count) >= n_all"
    )
    return middle_df.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    )
