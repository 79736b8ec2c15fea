"""Resample a corpus to target weights using entropy balancing (Hainmueller, 2012).

Each *group* (e.g. a source or language) has a target word count. Entropy balancing finds the
sampling rates that meet the targets with minimum relative entropy to the original distribution.
Rates have the form ``min(max_copies, exp(sum of one multiplier per group))``, and the multipliers
minimise a convex dual. Documents in the same groups form a *cell* and share a rate, so Newton's
method runs on per-cell aggregates and the texts are only read to count words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.llm.arrays import to_list_array, from_list_array
from bedwave.llm.frames import wrap_rows, unwrap_rows, with_text_columns
from bedwave.llm.words import WHITESPACE_SPLIT_TABLE, split_words
from bedwave.schemas import to_ddl
from bedwave.sources.storage import materialize

# Limit on both the number of groups and the number of overlapping group pairs in the Newton system.
MAX_TERMS = 1_000_000

# Number of hash buckets per cell and size class. Each size class spans a factor of two.
_NUM_BUCKETS = 256
_TOLERANCE = 1e-7
_MAX_PASSES = 100
_CELL_PLAN_SCHEMA = {
    "cell": "array<string>",
    "rate": "double",
    "sizes": "array<double>",
    "targets": "array<double>",
}

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class _Dual:
    """Terms of the dual at given multipliers, summed over all cells. The Hessian is sparse."""

    value: float
    taken: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


def allocate_capped(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its limit."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        over_limit = shares > limits
        if not over_limit.any():
            break
        shares[over_limit], is_active[over_limit] = limits[over_limit], False
    return shares


def _collect_terms(terms: DataFrame) -> pa.Table:
    collected = terms.limit(MAX_TERMS + 1).toArrow()
    if len(collected) > MAX_TERMS:
        raise ValueError(
            f"more than {MAX_TERMS} groups or overlaps of groups to balance"
        )
    return collected


def _compute_targets(
    groups: pa.Table, weights: Sequence[Weights], volume: float, max_copies: int
) -> np.ndarray:
    sizes = groups["words"].to_numpy()
    targets = np.zeros(len(groups))
    for margin, spec in enumerate(weights):
        group_ids = np.flatnonzero(groups["margin"].to_numpy() == margin)
        values = groups["value"].take(group_ids).to_pylist()
        weight_by_value = (
            spec if isinstance(spec, Mapping) else dict(zip(values, cycle(spec)))
        )
        group_weights = np.array(
            [weight_by_value.get(value, 0) for value in values], float
        )
        targets[group_ids] = allocate_capped(
            volume * sizes[group_ids].sum(),
            group_weights,
            max_copies * sizes[group_ids],
        )
    return targets


def _lookup_group_values(values: np.ndarray) -> Column:
    """Return an array column that maps each id in a cell's ``groups`` to its value."""

    @F.arrow_udf("array<double>")
    def lookup_values(groups: pa.Array) -> pa.Array:
        group_ids, offsets = from_list_array(groups)
        return to_list_array(values[group_ids].astype(float), offsets)

    return lookup_values("groups")


def _with_sampling_rates(
    cells: DataFrame, multipliers: np.ndarray, max_copies: int
) -> DataFrame:
    tilt = F.aggregate(
        _lookup_group_values(multipliers), F.lit(0.0), lambda acc, x: acc + x
    )
    rate = F.least(F.exp("tilt"), F.lit(float(max_copies)))
    return cells.withColumn("tilt", tilt).withColumn("rate", rate)


def _evaluate_dual(cells: DataFrame, multipliers: np.ndarray, max_copies: int) -> _Dual:
    """Compute the dual's value, gradient and Hessian in one pass over the cells."""
    sampled_words = F.col("words") * F.col("rate")
    excess_tilt = F.greatest(F.col("tilt") - log(max_copies), F.lit(0.0))
    # Capped cells have zero curvature. Use a small value instead so that the system stays solvable
    # when an entire group is capped.
    curvature = sampled_words * F.when(excess_tilt > _TOLERANCE, 0.02).otherwise(1.0)
    value = sampled_words * (1 + excess_tilt) / F.size("groups") ** 2
    terms = (
        _with_sampling_rates(cells, multipliers, max_copies)
        .withColumn("group", F.explode("groups"))
        .withColumn("other", F.explode("groups"))
        .groupBy("group", "other")
        .agg(F.sum(sampled_words), F.sum(curvature), F.sum(value))
    )
    sorted_terms = _collect_terms(terms).sort_by(
        [("group", "ascending"), ("other", "ascending")]
    )
    rows, columns, words, curvatures, values = (
        column.to_numpy() for column in sorted_terms.columns
    )
    words_by_group = np.bincount(rows, words * (rows == columns), len(multipliers))
    return _Dual(values.sum(), words_by_group, rows, columns, curvatures)


def _newton_step(dual: _Dual, shortfall: np.ndarray) -> np.ndarray:
    """Solve ``Hessian @ step = shortfall`` using preconditioned conjugate gradients."""
    size = len(shortfall)
    diagonal = np.bincount(
        dual.rows, dual.curvature * (dual.rows == dual.columns), size
    )
    diagonal[diagonal == 0] = 1
    step, residual = np.zeros(size), shortfall.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(size):
        hessian_product = np.bincount(
            dual.rows, dual.curvature * direction[dual.columns], size
        )
        hessian_product += 1e-9 * diagonal * direction
        alpha = error / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        prev_error = error
        error = residual @ (residual / diagonal)
        if error <= 1e-18 * initial_error:
            break
        direction = residual / diagonal + error / prev_error * direction
    return step


def _solve_multipliers(
    cells: DataFrame, targets: np.ndarray, max_copies: int
) -> np.ndarray:
    """Solve for the multipliers that meet the targets, using Newton's method with step halving."""
    has_target = targets > 0
    multipliers = np.where(has_target, 0.0, -np.inf)
    dual = _evaluate_dual(cells, multipliers, max_copies)
    damping = 1.0
    for _ in range(_MAX_PASSES):
        shortfall = targets - dual.taken
        if (np.abs(shortfall) <= _TOLERANCE * targets).all():
            return multipliers
        step = damping * _newton_step(dual, shortfall)
        # Rates are exponential in the multipliers, so apply the step as a relative change in rate.
        step = np.log1p(np.maximum(step, -0.99))
        trial = _evaluate_dual(cells, multipliers + step, max_copies)
        if trial.value - step @ targets <= dual.value * (1 + 1e-12):
            multipliers = multipliers + step
            dual = trial
            damping = min(1.0, 2 * damping)
        else:
            damping /= 2
        if np.abs(multipliers[has_target]).max() > 50:
            break
    raise ValueError(
        f"the targets cannot be met together with at most {max_copies} copies"
    )


def _round_bucket_rates(cell: pa.Table) -> pa.Table:
    """Round a cell's sampling rate up or down per bucket to match its target word count.

    Buckets are processed from long documents to short ones, each compensating for the accumulated
    rounding error. Every size class is therefore sampled at close to the cell's rate, and the
    short documents absorb the remaining error.
    """
    base_copies, fraction = divmod(round(cell["rate"][0].as_py(), 8), 1)
    buckets = sorted(
        zip(cell["lot"].to_pylist(), cell["words"].to_pylist()), reverse=True
    )
    remaining = sum(size for _, size in buckets)
    needed, rounded_up = fraction * remaining, []
    for bucket, size in buckets:
        remaining -= size
        excess = max(0, size - needed)
        shortage = max(0, needed - remaining)
        if excess < shortage or (
            excess == shortage and needed - fraction * remaining >= size / 2
        ):
            needed -= size
            rounded_up.append(bucket)
    rounding = {
        "whole": [int(base_copies)],
        "rounded_up": pa.array([rounded_up], pa.list_(pa.int64())),
    }
    return pa.table({name: cell[name][:1] for name in _CELL_PLAN_SCHEMA} | rounding)


def _assign_buckets(docs: DataFrame, columns: Sequence[str], seed: int) -> DataFrame:
    cell = F.array(*(F.col(name).cast("string") for name in columns))
    rows = with_text_columns(
        wrap_rows(docs, cell=cell, doc_id=F.col("doc_id"), text=F.col("text")),
        lambda texts: [split_words(texts, WHITESPACE_SPLIT_TABLE).counts],
        {"size": "bigint"},
    )
    size_class = F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_NUM_BUCKETS))
    return rows.withColumn("lot", size_class * _NUM_BUCKETS + hash_bucket)


def _collect_group_totals(buckets: DataFrame) -> pa.Table:
    """Collect total ``words`` per ``margin`` and ``value``, sorted by code point, nulls last."""
    values = buckets.select(F.posexplode("cell").alias("margin", "value"), "words")
    groups = _collect_terms(
        values.groupBy("margin", "value").agg(F.sum("words").alias("words"))
    )
    return groups.sort_by([("margin", "ascending"), ("value", "ascending")])


def _build_cells(buckets: DataFrame, groups: pa.Table) -> DataFrame:
    group_keys = zip(groups["margin"].to_pylist(), groups["value"].to_pylist())
    id_by_key = {key: group_id for group_id, key in enumerate(group_keys)}

    @F.arrow_udf("array<bigint>")
    def lookup_group_ids(cells: pa.Array) -> pa.Array:
        return pa.array(
            [[id_by_key[key] for key in enumerate(cell)] for cell in cells.to_pylist()]
        )

    cells = buckets.groupBy("cell").agg(F.sum("words").alias("words"))
    return materialize(cells.withColumn("groups", lookup_group_ids("cell")))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str, Weights],
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample. Deterministic for a given seed.

    Args:
        weights: for each column to balance, either a mapping from its values (as strings) to
            weights, defaulting to zero, or a sequence of weights cycled over its values in code
            point order, nulls last.
        volume: output word count, as a multiple of the corpus word count.
        max_copies: maximum copies per document. Each target is capped at this multiple of its
            group's word count, and the excess is redistributed by weight.

    Adds ``size`` (word count of the full text, split on ASCII whitespace), ``rate`` and ``copies``.
    For each balanced column C, also adds the input and target word counts of the row's group as
    ``C_size`` and ``C_target``. Null is treated as its own group. A text that is null or has no
    words gets size 0 and no copies. Duplicate rows are all counted and get the same number of
    copies, as do rows of similar size with a null ``doc_id``. Empty input gives empty output.
    Other columns are preserved unless an added column has the same name.

    Raises:
        ValueError: if the targets for different columns conflict.
    """
    rows = _assign_buckets(docs, list(weights), seed)
    buckets = materialize(rows.groupBy("cell", "lot").agg(F.sum("size").alias("words")))
    groups = _collect_group_totals(buckets)
    targets = _compute_targets(groups, list(weights.values()), volume, max_copies)
    cells = _build_cells(buckets, groups)
    rates = _with_sampling_rates(
        cells, _solve_multipliers(cells, targets, max_copies), max_copies
    ).select(
        "cell",
        "rate",
        _lookup_group_values(groups["words"].to_numpy()).alias("sizes"),
        _lookup_group_values(targets).alias("targets"),
    )
    schema = to_ddl(
        {**_CELL_PLAN_SCHEMA, "whole": "bigint", "rounded_up": "array<bigint>"}
    )
    plan = materialize(
        buckets.join(rates, "cell")
        .groupBy("cell")
        .applyInArrow(_round_bucket_rates, schema)
    )
    copies = F.expr(
        "if(size > 0, int(whole) + int(array_contains(rounded_up, lot)), 0)"
    )
    new_columns = {"size": F.col("size"), "rate": F.col("rate"), "copies": copies}
    for margin, name in enumerate(weights):
        new_columns[f"{name}_size"] = F.col("sizes")[margin].cast("bigint")
        new_columns[f"{name}_target"] = F.col("targets")[margin]
    return unwrap_rows(
        join_lookup(rows, plan, ["cell"], "left", hash_salt("doc_id")), **new_columns
    )


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` number."""
    copy_numbers = F.sequence(F.lit(1), F.col("copies"))
    return mix_plan.filter("copies > 0").withColumn("copy", F.explode(copy_numbers))
