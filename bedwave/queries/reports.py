"""Reports on the stored summaries."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.operators import reports
from bedwave.operators.batches import dedup_rows, latest_summaries
from bedwave.operators.summary import with_coverage
from bedwave.plans.batches import count_encounters
from bedwave.sources.storage import resolve_output_path
from bedwave.sources.store import BatchStore
from bedwave.sources.tables import load


def _load_distinct_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_rows(load(spark, data_dir, "stored_summaries"))


def _load_latest_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_summaries(load(spark, data_dir, "stored_summaries"))


def qualification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualifying ICP recordings and encounters, and list their points of care."""
    return reports.build_qualification_report(_load_distinct_summaries(spark, data_dir))


def recording_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's ICP time as a fraction of its file's time span."""
    coverage_df = with_coverage(_load_distinct_summaries(spark, data_dir))
    return coverage_df.select(
        "file_path", "wave_label", "icp_time_us", "file_span_us", "coverage"
    )


def qualifying_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank points of care by the total ICP time of their qualifying recordings."""
    return reports.rank_locations(_load_latest_summaries(spark, data_dir))


def weekly_acquisition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pressure recordings by unit and week to show when acquisition starts or drops."""
    return reports.compute_weekly_trend(_load_latest_summaries(spark, data_dir))


def passing_channel_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile passing channel IDs per label to check the assumption that ICP is on channel 2."""
    return reports.profile_channels(_load_latest_summaries(spark, data_dir))


def companion_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the other waveforms recorded alongside ICP, for planning multi-waveform studies."""
    return reports.companion_labels(_load_latest_summaries(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of pressure recordings for manual review.

    The sample is stratified by unit and verdict.
    """
    return reports.draw_review_sample(_load_latest_summaries(spark, data_dir))


def approx_qualifying_encounters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct qualifying encounter counts per unit and overall from stored sketches."""
    store = BatchStore(spark, resolve_output_path(spark, out_dir, "encounters"))
    return count_encounters(store, load(spark, data_dir, "stored_summaries"))
