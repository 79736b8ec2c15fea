"""Tests that approximate aggregates and random samples stay within their specified bounds."""

import random
from collections import Counter, defaultdict

import pytest

from bedwave.domain import PRESSURE_LABEL
from bedwave.operators.messages import filter_numeric_messages
from bedwave.operators.reports import (
    draw_review_sample,
    build_encounter_sketches,
    estimate_encounters,
)
from bedwave.operators.statistics import estimate_channel_quantiles
from bedwave.queries import channels, reports
from bedwave.queries.reports_sql import REVIEW_STRATA
from bedwave.queries.terms_sql import DECODED_CTES, ICP_FILTER
from bedwave.schemas import STORED_SUMMARIES
from tests.support import (
    make_df,
    message,
    make_messages_df,
    collect_sorted_rows,
    run_sql,
    make_summary_row,
)


@pytest.fixture(params=["sample", "untidy"])
def data_dir(request, data_root, untidy_dir) -> str:
    return untidy_dir if request.param == "untidy" else f"{data_root}/sf0.01"


def assert_quantiles(
    values: list[float], estimates: list[float], quantiles: list[float]
) -> None:
    assert min(values) <= min(estimates) and max(estimates) <= max(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.005) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.005) * len(values) - 1
        )


def test_channel_quantiles(spark, data_dir):
    reference_sql = f"""WITH {DECODED_CTES} SELECT file_path, wave_label, channel_id, list(message_mean)
        FROM decoded WHERE is_numeric AND wave_label IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(channels.approx_channel_medians(spark, data_dir))
    for row, (*key, means) in zip(
        actual, collect_sorted_rows(run_sql(reference_sql, data_dir)), strict=True
    ):
        assert row[:4] == (*key, len(means))
        assert_quantiles(means, row[4:], [0.05, 0.5, 0.95])


def test_large_channel_quantiles_merge_across_partitions(spark):
    rng = random.Random(2)
    means = [rng.expovariate(0.1) for _ in range(20_000)]
    messages_df = make_messages_df(
        spark, (message(repr(mean)) for mean in means)
    ).repartition(16)
    assert_quantiles(
        means,
        estimate_channel_quantiles(filter_numeric_messages(messages_df)).first()[4:],
        [0.05, 0.5, 0.95],
    )


def test_unit_quantiles(spark, data_dir):
    reference_sql = f"""WITH {DECODED_CTES} SELECT facility, point_of_care, flatten(list(samples))
        FROM decoded WHERE is_numeric AND {ICP_FILTER} GROUP BY ALL"""
    actual = collect_sorted_rows(
        channels.approx_unit_pressure_quantiles(spark, data_dir)
    )
    for row, (*key, samples) in zip(
        actual, collect_sorted_rows(run_sql(reference_sql, data_dir)), strict=True
    ):
        assert row[:5] == (*key, len(samples), min(samples), max(samples))
        assert_quantiles(samples, row[5:], [0.05, 0.25, 0.5, 0.75, 0.95])


def test_approx_distinct_encounter_counts(spark, data_dir):
    encounters_by_unit = defaultdict(set)
    reference_sql = (
        "SELECT csn, point_of_care FROM stored_summaries WHERE verdict = 'pass'"
    )
    for encounters, units in collect_sorted_rows(run_sql(reference_sql, data_dir)):
        for unit in {None, *units}:
            encounters_by_unit[unit] |= set(encounters) - {None}
    actual = dict(
        collect_sorted_rows(reports.approx_qualifying_encounters(spark, data_dir))
    )
    assert actual == {
        unit: pytest.approx(len(ids), rel=0.05, abs=2)
        for unit, ids in encounters_by_unit.items()
    }


def test_sketches_have_bounded_size_and_deduplicate_across_batches(spark):
    batches_df = spark.range(300_000).selectExpr(
        "id DIV 100000 AS batch_id",
        "'pass' AS verdict",
        "array(string(id % 170000)) AS csn",
        "array('ICU') AS point_of_care",
    )
    null_csn_df = make_df(
        spark, STORED_SUMMARIES, [make_summary_row(csn=[None], point_of_care=["OR"])]
    )
    sketches_df = build_encounter_sketches(
        batches_df.unionByName(null_csn_df.select(batches_df.columns))
    )
    assert (
        max(len(sketch) for (sketch,) in collect_sorted_rows(sketches_df, "digest"))
        < 17_000
    )
    expected_count = pytest.approx(170_000, rel=0.03)
    assert dict(collect_sorted_rows(estimate_encounters(sketches_df))) == {
        None: expected_count,
        "ICU": expected_count,
        "OR": 0,
    }


def test_review_sample_has_expected_size_per_stratum(spark, data_dir):
    files_by_stratum = defaultdict(set)
    samples_by_stratum = defaultdict(list)
    for unit, verdict, path in collect_sorted_rows(run_sql(REVIEW_STRATA, data_dir)):
        files_by_stratum[unit, verdict].add(path)
    for unit, verdict, *sample_row in collect_sorted_rows(
        reports.review_sample(spark, data_dir)
    ):
        samples_by_stratum[unit, verdict].append(sample_row)
    assert samples_by_stratum.keys() == files_by_stratum.keys()
    for stratum, files in files_by_stratum.items():
        ranks, stratum_sizes, sampled_files = zip(*samples_by_stratum[stratum])
        assert ranks == tuple(range(1, min(20, len(files)) + 1))
        assert set(stratum_sizes) == {len(files)} and len(
            files & set(sampled_files)
        ) == len(sampled_files)


def test_review_sample_is_uniform_and_deterministic(spark):
    # Each of the 400 units has the same 40 files, and higher-numbered files have more duplicates.
    summaries_df = spark.range(400 * 40).selectExpr(
        "array(string(id DIV 40)) AS point_of_care",
        "string(id % 40) AS file_path",
        "'pass' AS verdict",
        f"'{PRESSURE_LABEL}' AS wave_label",
        "explode(sequence(0, id % 40 DIV 10))",
    )
    sampled_rows = collect_sorted_rows(draw_review_sample(summaries_df))
    assert sampled_rows == collect_sorted_rows(
        draw_review_sample(summaries_df.repartition(5))
    )
    selection_counts = Counter(row[-1] for row in sampled_rows)
    assert len(selection_counts) == 40 and all(
        160 <= n <= 240 for n in selection_counts.values()
    )
