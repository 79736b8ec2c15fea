"""Streaming jobs that ingest and scan incoming exports and maintain cohort totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.distributed.tasks import ensure_min_parallelism
from bedwave.domain import RECORDING_KEYS, ScanRules
from bedwave.operators.channels import (
    TALLY,
    TALLY_KEYS,
    build_file_errors,
    filter_valid_files,
    validate_aggregates,
    with_message_metrics,
    aggregate_channels,
)
from bedwave.operators.cohort import (
    get_cohort_members,
    compute_encounter_totals,
    with_encounter_key,
)
from bedwave.operators.summary import (
    with_file_outcomes,
    file_span,
    qualified_duration,
    recording_verdict,
    summarize,
)
from bedwave.plans.batches import LATEST_SUMMARIES, merge_runs
from bedwave.plans.scan import add_scan, read_completed_files, read_scan
from bedwave.schemas import ERRORS, MESSAGES, SUMMARY
from bedwave.sources.exports import read_inbox, read_messages
from bedwave.sources.localities import by_encounter, by_file_date
from bedwave.sources.storage import Location, materialize
from bedwave.sources.store import Batch, Table
from bedwave.sources.tables import read_parquet
from bedwave.streaming.jobs import BatchStoreJob, StreamJob


class MessageIngest(StreamJob):
    """Ingests messages into a Parquet table, dropping exact duplicates however late they arrive.

    The deduplication state stores only a 32-byte digest per message, not its samples.
    """

    schema = {name: dtype for name, dtype in MESSAGES.items() if name != "row_index"}

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        # JSON distinguishes nulls from empty strings. Cast first to avoid millisecond truncation.
        payload = F.to_json(
            F.array(*(F.col(name).cast("string") for name in self.schema))
        )
        hashed = messages.select(
            *self.schema, F.unhex(F.sha2(payload, 256)).alias("digest")
        )
        deduplicated = hashed.dropDuplicates(["digest"]).drop("digest")
        return deduplicated.writeStream.format("parquet").option(
            "path", f"{self.folder}/messages"
        )

    def result(self) -> DataFrame:
        table_path = f"{self.folder}/messages"
        paths = [table_path] if Location(self.spark, table_path).exists() else []
        return read_parquet(self.spark, self.schema, *paths)


class InboxScan(BatchStoreJob):
    """Scans raw files as they land, adding each to the summary or the error table exactly once.

    The input stream contains either file contents or file paths from ``watch_exports``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ScanRules = ScanRules()
    ):
        super().__init__(spark, folder)
        self.rules = rules

    def apply(self, inbox: DataFrame, batch: Batch) -> None:
        has_bytes = "file_bytes" in inbox.columns
        files = inbox.select("file_path")
        files = (
            files
            if has_bytes
            else files.union(self.claimed_files(batch.number)).distinct()
        )
        files = materialize(files)
        completed_files = read_completed_files(self.store, near=files)
        new_files = files.join(completed_files, "file_path", "left_anti")
        if has_bytes:
            repartitioned = ensure_min_parallelism(inbox, "file_path")
            messages = read_inbox(
                repartitioned.join(completed_files, "file_path", "left_anti")
            )
        else:
            messages = read_messages(new_files)
        add_scan(batch, new_files, summarize(messages, self.rules))

    def result(self) -> DataFrame:
        """Return the stored scan outcome and totals for each processed file."""
        return with_file_outcomes(
            read_completed_files(self.store), read_scan(self.store)
        ).selectExpr(
            "file_path",
            "coalesce(error_code, 'summarized') AS outcome",
            "n_recordings",
            "n_passing",
            "icp_time_us",
        )


class LiveScan(BatchStoreJob):
    """Updates each recording's verdict and ICP time while its export is still being written.

    The state is one aggregate per channel. Each batch revalidates the affected files, since a new
    message can change a verdict, invalidate a file, or make it valid by adding a second sample type.
    """

    tallies = Table("tallies", TALLY, TALLY_KEYS, by_file_date)
    errors = Table("errors", ERRORS, keys=("file_path",))
    table = Table(
        "summary",
        {
            **dict.fromkeys(RECORDING_KEYS, "string"),
            "n_messages": "bigint",
            "n_channels": "bigint",
            "start_time": "timestamp_ntz",
            "end_time": "timestamp_ntz",
            "verdict": "string",
            "icp_time_us": "bigint",
        },
        keys=("file_path",),
    )

    def __init__(
        self, spark: SparkSession, folder: str, rules: ScanRules = ScanRules()
    ):
        super().__init__(spark, folder)
        self.rules = rules

    def prepare(self, messages: DataFrame) -> DataFrame:
        return aggregate_channels(with_message_metrics(messages, self.rules.labels))

    def apply(self, updates: DataFrame, batch: Batch) -> None:
        files = batch.write(self.tallies, updates).select("file_path").distinct()
        aggregates = batch.after(self.tallies, near=files).join(
            files, "file_path", "left_semi"
        )
        validated = materialize(validate_aggregates(aggregates, self.rules))
        summary = filter_valid_files(validated).groupBy(*RECORDING_KEYS)
        summary = summary.agg(
            F.sum("n_messages").alias("n_messages"),
            F.count_distinct(F.struct("channel_id")).alias("n_channels"),
            *file_span(),
            recording_verdict(),
            qualified_duration(),
        )
        batch.write(self.table, summary, replacing=files)
        batch.write(self.errors, build_file_errors(validated), replacing=files)

    def faulty_files(self) -> DataFrame:
        """Return the error rows for files that currently fail validation."""
        return self.store.read(self.errors)


class LiveCohortTotals(BatchStoreJob):
    """Updates cohort totals as summary rows from scan runs arrive, in any order."""

    # A copy of the latest summaries with only the columns the totals need, clustered by encounter.
    recordings = Table(
        "by_encounter",
        {
            "csn": "string",
            **{
                name: SUMMARY[name]
                for name in (*RECORDING_KEYS, "verdict", "icp_time_us")
            },
            **dict.fromkeys(("start_time", "end_time"), "timestamp_ntz"),
        },
        keys=("csn", *RECORDING_KEYS),
        locality=by_encounter,
    )
    table = Table(
        "totals",
        {
            "csn": "string",
            "n_rows": "bigint",
            "n_passing": "bigint",
            "total_icp_time_us": "bigint",
            "last_end": "timestamp_ntz",
        },
        keys=("csn",),
    )

    def __init__(self, spark: SparkSession, folder: str, cohort: DataFrame):
        super().__init__(spark, folder)
        self.members = get_cohort_members(cohort)

    def apply(self, runs: DataFrame, batch: Batch) -> None:
        new = merge_runs(batch, runs)
        # A rescan can reassign a recording to another encounter, so recompute its previous one too.
        old = batch.before(LATEST_SUMMARIES, near=new).join(
            new, list(RECORDING_KEYS), "left_semi"
        )
        old = materialize(with_encounter_key(old).select(*self.recordings.keys))
        new = batch.write(self.recordings, with_encounter_key(new), replacing=old)
        affected = materialize(
            new.select("csn").union(old.select("csn")).intersect(self.members)
        )
        snapshot = batch.after(self.recordings, near=affected)
        recordings = join_lookup(
            snapshot, affected, ["csn"], "left_semi", hash_salt("file_path")
        )
        batch.write(
            self.table, compute_encounter_totals(recordings), replacing=affected
        )
