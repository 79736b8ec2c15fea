"""Tests for data mix targets, sampling rates and rounding of rates to copy counts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedwave.llm.mixing import plan_mix, explode_copies, allocate_capped
from tests.llm.support import table
from tests.support import as_if_large, assert_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string, lang string"


def corpus(spark, cell_counts: dict[tuple, int], partitions: int = 3):
    rng = random.Random(6)
    doc_cells = [cell for cell, count in cell_counts.items() for _ in range(count)]
    rows = [
        (i, "w " * int(rng.lognormvariate(3.5, 1)), *cell)
        for i, cell in enumerate(doc_cells)
    ]
    return table(spark, rows, SCHEMA, partitions)


def get_relative_errors(plan, column: str) -> list[float]:
    target_ratio = F.sum(F.col("size") * F.col("copies")) / F.max(f"{column}_target")
    return [
        abs(ratio - 1) for _, ratio in plan.groupBy(column).agg(target_ratio).collect()
    ]


def test_excess_is_redistributed_within_caps():
    allocations = allocate_capped(
        100, np.array([5.0, 2, 1, 0]), np.array([10, 55, 100, 100])
    )
    assert allocations.tolist() == [10, 55, 35, 0]
    assert allocate_capped(100, np.ones(2), np.array([10, 20])).tolist() == [10, 20]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes = {"Z": 10, "a": 100, "b": 0, "é": 100, None: 190}
    rows = [
        (i, "w\n" * size, source, None)
        for i, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(table(spark, rows, SCHEMA), {"source": (5, 2, 1)}, volume=1.5)
    expected = [
        ("Z", 10, 20),
        ("a", 100, 190),
        ("b", 0, 0),
        ("é", 100, 200),
        (None, 190, 190),
    ]
    assert_rows(plan, expected, "source", "source_size", "source_target")


def test_copy_counts_meet_targets_and_are_deterministic(spark):
    cell_counts = {
        ("hot", "en"): 2000,
        ("b", "en"): 60,
        ("c", "en"): 300,
        ("d", "en"): 900,
    }
    weights = {"source": {"hot": 6, "b": 5, "c": 1, "d": 1}}
    plan = plan_mix(corpus(spark, cell_counts), weights, volume=1.2)
    assert max(get_relative_errors(plan, "source")) < 0.005
    assert plan.filter("size > 0 AND (abs(copies - rate) >= 1 OR copies > 2)").isEmpty()
    with as_if_large(spark):
        rerun = plan_mix(corpus(spark, cell_counts, partitions=1), weights, volume=1.2)
        assert collect_sorted_rows(rerun, "doc_id", "copies") == collect_sorted_rows(
            plan, "doc_id", "copies"
        )

    # Long and short documents are sampled at the same rate.
    by_length = plan.filter("source = 'hot'").groupBy(F.col("size") > 33)
    assert all(
        abs(error) < 0.05
        for _, error in by_length.agg(F.expr("avg(copies - rate)")).collect()
    )
    copy_counts = (
        explode_copies(plan).groupBy("doc_id").agg(F.max("copy"), F.count("*"))
    )
    assert_rows(
        copy_counts,
        collect_sorted_rows(plan.filter("copies > 0"), "doc_id", "copies", "copies"),
    )


@pytest.mark.parametrize("max_copies", [2, 50], ids=["capped", "free"])
def test_balances_two_columns_jointly(spark, max_copies):
    cell_counts = {
        ("web", "en"): 900,
        ("web", "de"): 400,
        ("books", "en"): 400,
        ("books", "de"): 60,
    }
    weights = {"source": [1], "lang": [1]}
    plan = plan_mix(corpus(spark, cell_counts), weights, max_copies=max_copies)
    assert (
        max(get_relative_errors(plan, "source") + get_relative_errors(plan, "lang"))
        < 0.005
    )
    rates = plan.select("source", "lang", "rate").distinct()
    books_de, books_en, web_de, web_en = (
        rate for *_, rate in collect_sorted_rows(rates)
    )
    assert books_en * web_de / web_en > 2
    assert books_de == pytest.approx(min(books_en * web_de / web_en, max_copies))


def test_source_without_weight_is_excluded(spark):
    docs = corpus(spark, {("a", "en"): 30, ("b", "en"): 30})
    mix = explode_copies(plan_mix(docs, {"source": {"a": 1}}, volume=0.25))
    assert_rows(mix.select("source").distinct(), [("a",)])


def test_rejects_infeasible_targets(spark):
    docs = corpus(spark, {("a", "de"): 30, ("b", "en"): 30})
    with pytest.raises(ValueError, match="cannot be met"):
        plan_mix(docs, {"source": [3, 1], "lang": [1, 3]})
