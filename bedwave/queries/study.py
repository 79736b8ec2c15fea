"""Encounter-level and study cohort queries over the stored summaries."""

from pyspark.sql import DataFrame, SparkSession

from bedwave.operators import cohort
from bedwave.operators.batches import dedup_rows, latest_summaries
from bedwave.plans.study import Study, refresh_study, compute_study_totals
from bedwave.queries.scan import get_manifest_csv_path
from bedwave.sources.cohort import read_cohort
from bedwave.sources.storage import new_shared_subdir, resolve_output_path
from bedwave.sources.tables import load, table_path, write_table


def _load_cohort_rows(
    spark: SparkSession, data_dir: str, encounters: str | None = None
) -> DataFrame:
    cohort_df = read_cohort(
        spark, encounters or table_path(data_dir, "cohort_encounters")
    )
    return cohort.filter_cohort(
        dedup_rows(load(spark, data_dir, "stored_summaries")), cohort_df
    )


def refresh_study_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan new exports, merge them with earlier batches, deduplicate, and compute cohort totals."""
    study = Study(
        folder=out_dir or new_shared_subdir(spark, "study"),
        manifest=get_manifest_csv_path(spark, data_dir),
        cohort=table_path(data_dir, "cohort_encounters"),
        earlier_batches=(table_path(data_dir, "stored_summaries"),),
        messages=table_path(data_dir, "wave_messages"),
    )
    refresh_study(spark, study)
    return compute_study_totals(spark, study)


def cohort_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encounters: str | None = None,
) -> DataFrame:
    """Write and return the summary rows for the cohort's encounters.

    ``encounters`` is a JSON list or a table path. It defaults to the cohort table in ``data_dir``.
    """
    output_path = resolve_output_path(spark, out_dir, "cohort_rows")
    return write_table(_load_cohort_rows(spark, data_dir, encounters), output_path)


def cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ICP time, files and points of care for each cohort encounter."""
    return cohort.compute_cohort_totals(_load_cohort_rows(spark, data_dir))


def encounter_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort encounter's recordings by start time, with cumulative ICP time."""
    return cohort.encounter_timeline(_load_cohort_rows(spark, data_dir))


def encounter_recording_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the files of each encounter's first and second-to-last recordings for review."""
    distinct_summaries = dedup_rows(load(spark, data_dir, "stored_summaries"))
    return cohort.select_recordings(cohort.with_encounter_key(distinct_summaries))


def cohort_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each cohort encounter has pressure data, and the reason if it is missing."""
    latest = latest_summaries(load(spark, data_dir, "stored_summaries"))
    return cohort.find_data_gaps(latest, load(spark, data_dir, "cohort_encounters"))


def linked_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of encounters linked by shared files.

    Each component can then be reviewed or withheld as a whole.
    """
    return cohort.link_encounters(load(spark, data_dir, "stored_summaries"))
