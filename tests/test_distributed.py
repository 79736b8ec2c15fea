"""Tests for the skewed-key helpers against plain Python, with keys split into many range slices."""

import math
import random
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from bedwave.distributed import joins
from bedwave.distributed.components import connected_components
from bedwave.distributed.intervals import merge_intervals, overlapping_pairs
from bedwave.distributed.ordering import (
    SLICE_COL,
    exact_medians,
    find_runs,
    assign_range_slices,
    number_runs,
    with_running_aggregates,
)
from tests.support import assert_rows, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_slices")


def table(spark, schema: dict, rows):
    return make_df(spark, schema, [dict(zip(schema, row)) for row in rows])


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[int | None]]:
    rng = random.Random(3)
    random_values = [rng.choice([1, 1, 2, -5, None]) for _ in range(90)]
    return {
        "hot": random_values + [7] * 120 + random_values,
        None: random_values[:20],
        "lone": [None],
    }


@pytest.fixture
def rows(spark, series):
    records = [
        (key, n, value)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    return table(spark, {"key": "string", "n": "bigint", "value": "bigint"}, records)


def test_hot_key_is_distributed_evenly_across_slices(rows):
    sizes = [
        size
        for _, size in collect_sorted_rows(
            assign_range_slices(rows, ["key"], ["n"]).groupBy(SLICE_COL).count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 5


def test_running_aggregates(rows, series):
    value_col = F.col("value")
    result_df = with_running_aggregates(
        rows,
        ["key"],
        ["n"],
        sums={"s": value_col},
        maxima={"m": value_col},
        totals={"t": value_col},
    )
    expected = []
    for key, values in series.items():
        non_null = [value for value in values if value is not None]
        for n in range(len(values)):
            preceding = [value for value in values[:n] if value is not None]
            expected.append(
                (
                    key,
                    n,
                    sum(preceding),
                    max(preceding, default=None),
                    sum(non_null) if non_null else None,
                )
            )
    assert_rows(result_df, expected, "key", "n", "s", "m", "t")


def test_runs_are_merged_across_slice_boundaries(rows, series):
    runs_df = find_runs(
        assign_range_slices(rows, ["key"], ["n"]).withColumn("length", F.lit(1)),
        ["key"],
        ["n"],
        continues=lambda previous: previous("value").eqNullSafe(F.col("value")),
        merges={"value": F.max, "length": F.sum},
    )
    expected = [
        (key, run_number, value, len(list(run)))
        for key, values in series.items()
        for run_number, (value, run) in enumerate(groupby(values), start=1)
    ]
    assert_rows(
        number_runs(runs_df, ["key"], "number"),
        expected,
        "key",
        "number",
        "value",
        "length",
    )


def test_exact_medians(spark):
    nan, rng = math.nan, random.Random(4)
    groups = {
        "even": (rng.sample(range(200), 200), 99.5),
        "odd": ([*range(101), None], 50),
        "ties": ([1] * 50 + [4] * 49 + [9], 2.5),
        "some nan": ([nan, 1, 2], 2),
        "half nan": ([nan, 1], nan),
        None: ([-math.inf, 3, math.inf], 3),
    }
    records = [(key, value) for key, (group, _) in groups.items() for value in group]
    df = table(
        spark, {"key": "string", "value": "double"}, [*records, ("nothing", None)]
    )
    expected = [(key, median) for key, (_, median) in groups.items()]
    assert_rows(exact_medians(df, ["key"], "value", "median"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, rows, monkeypatch, how
):
    schema = {"key": "string", "name": "string"}
    lookup_df = table(
        spark, schema, [("hot", "x"), ("hot", "y"), (None, "z"), ("other", "w")]
    )
    expected = collect_sorted_rows(joins.join_null_safe(rows, lookup_df, ["key"], how))
    assert (
        collect_sorted_rows(
            joins.join_lookup(rows, lookup_df, ["key"], how, joins.hash_salt("n"))
        )
        == expected
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    assert (
        collect_sorted_rows(
            joins.join_lookup(rows, lookup_df, ["key"], how, joins.hash_salt("n"))
        )
        == expected
    )


INTERVALS_SCHEMA = {
    "key": "string",
    "start_us": "bigint",
    "end_us": "bigint",
    "n_messages": "bigint",
}


def test_long_interval_merges_with_contained_intervals_in_later_slices(spark):
    contained = [("k", start, start + 1, 1) for start in range(0, 5000, 50)]
    others = [("k", -3, 6000, 1), ("k", 6010, 6010, 1), ("k", 6021, 6030, 1)]
    merged_df = merge_intervals(
        table(spark, INTERVALS_SCHEMA, contained + others), ["key"], max_gap_us=10
    )
    expected = [(-3, 6010, 102, None), (6021, 6030, 1, 11)]
    assert_rows(
        merged_df, expected, "start_us", "end_us", "n_messages", "gap_before_us"
    )


def test_overlaps_between_intervals_of_very_different_lengths(spark):
    rng = random.Random(6)
    starts = [rng.randrange(-40, 40) * rng.choice([1, 16, 10**9]) for _ in range(120)]
    lengths = [1, 2, 4, 5, 16, 17, 10**9, 2**57 + 1]
    intervals = [
        ("k", start, start + rng.choice(lengths), n) for n, start in enumerate(starts)
    ]
    sorted_intervals = sorted(
        intervals, key=lambda interval: (interval[1], interval[3])
    )
    expected = [
        (a[3], b[3]) for a, b in combinations(sorted_intervals, 2) if b[1] < a[2]
    ]
    pairs_df = overlapping_pairs(
        table(spark, INTERVALS_SCHEMA, intervals), ["key"], "n_messages"
    )
    assert_rows(
        pairs_df.selectExpr("earlier.n_messages AS a", "later.n_messages AS b"),
        expected,
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = [f"c{n}" for n in random.Random(7).sample(range(400), 400)]
    star = [f"s{n}" for n in range(50)]
    ring = ["r0", "r1", "r2"]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *combinations(ring, 2),
    ]
    components_df = connected_components(
        table(spark, {"node": "string", "other": "string"}, edges)
    )
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_rows(grouped_df, zip(map(sorted, (chain, star, ring))), "nodes")
