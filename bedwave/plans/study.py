"""End-to-end study pipeline: scan new exports, merge the results and report on the cohort."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bedwave.domain import FileSelection, ScanRules
from bedwave.operators.cohort import compute_encounter_totals, filter_cohort
from bedwave.operators.reports import build_qualification_report
from bedwave.plans.batches import write_deduplicated
from bedwave.plans.scan import ScanTargets, run_scan
from bedwave.schemas import MESSAGES, SUMMARY
from bedwave.sources.cohort import is_json_list, read_cohort
from bedwave.sources.summaries import read_summary
from bedwave.sources.tables import read_parquet, validate_no_overlap, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Study:
    """Inputs and configuration for a study refresh.

    Attributes:
        folder: output directory for ``batch``, ``merged``, ``report`` and ``cohort_rows``.
        manifest: path to the CSV manifest of exports.
        cohort: JSON list of encounters, or path to an encounter table.
        earlier_batches: paths to the summary tables of earlier runs.
        messages: path to a message table; if omitted, the listed files are read directly.
    """

    folder: str
    manifest: str
    cohort: str
    earlier_batches: tuple[str, ...] = ()
    messages: str | None = None
    selection: FileSelection = FileSelection()
    rules: ScanRules = ScanRules()

    @property
    def batch(self) -> ScanTargets:
        return ScanTargets.under(f"{self.folder}/batch")

    @property
    def merged(self) -> str:
        return f"{self.folder}/merged"

    @property
    def report(self) -> str:
        return f"{self.folder}/report"

    @property
    def cohort_rows(self) -> str:
        return f"{self.folder}/cohort_rows"


def _scan(spark: SparkSession, study: Study) -> None:
    run_scan(
        spark,
        study.manifest,
        study.batch,
        messages=(
            read_parquet(spark, MESSAGES, study.messages) if study.messages else None
        ),
        selection=study.selection,
        rules=study.rules,
    )


def _merge(spark: SparkSession, study: Study) -> None:
    summaries = read_summary(spark, *study.earlier_batches, study.batch.summary)
    write_deduplicated(summaries, study.merged)


def _report(spark: SparkSession, study: Study) -> None:
    report = build_qualification_report(read_parquet(spark, SUMMARY, study.merged))
    counts = write_table(report, study.report).select(
        "n_passing", "n_rows", "n_encounters"
    )
    log.info("%d of %d rows qualify, for %d encounters", *counts.first())


def _extract_cohort(spark: SparkSession, study: Study) -> None:
    merged = read_parquet(spark, SUMMARY, study.merged)
    write_table(
        filter_cohort(merged, read_cohort(spark, study.cohort)), study.cohort_rows
    )


STAGES = {"scan": _scan, "merge": _merge, "report": _report, "cohort": _extract_cohort}


def refresh_study(
    spark: SparkSession, study: Study, stages: Sequence[str] = tuple(STAGES)
) -> None:
    """Run the selected stages in pipeline order.

    Stages share data only through stored tables, and each overwrites its own output, so every
    stage is idempotent and can be run independently.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
    cohort_table = None if is_json_list(study.cohort) else study.cohort
    inputs = [study.manifest, study.messages, cohort_table, *study.earlier_batches]
    for target in (*study.batch, study.merged, study.report, study.cohort_rows):
        validate_no_overlap(spark, target, filter(None, inputs))
    for name, stage in STAGES.items():
        if name in stages:
            stage(spark, study)


def compute_study_totals(spark: SparkSession, study: Study) -> DataFrame:
    """Compute per-encounter totals from the study's stored cohort rows."""
    return compute_encounter_totals(
        read_parquet(spark, {**SUMMARY, "csn": "string"}, study.cohort_rows)
    )
