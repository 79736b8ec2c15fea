"""The command line: ``python -m bedwave COMMAND --help`` describes each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bedwave.domain import (
    ICP_LEAD,
    ICP_RANGE,
    FileSelection,
    Lead,
    PressureRange,
    ScanRules,
)
from bedwave.operators import batches, cohort
from bedwave.operators.manifest import rewrite_paths
from bedwave.operators.reports import build_qualification_report
from bedwave.plans import scan, study, traces
from bedwave.plans.batches import merge_errors, merge_summaries, write_deduplicated
from bedwave.queries.catalog import QUERIES
from bedwave.schemas import MESSAGES, STORED_SUMMARIES
from bedwave.session import build_session
from bedwave.sources.cohort import read_cohort
from bedwave.sources.manifest import read_manifest
from bedwave.sources.summaries import read_summary
from bedwave.sources.tables import read_parquet, validate_no_overlap, write_table
from bedwave.streaming.exports import (
    InboxScan,
    LiveCohortTotals,
    LiveScan,
    MessageIngest,
)
from bedwave.streaming.jobs import read_parquet_stream, watch_exports
from bedwave.streaming.patients import PerfusionMinutes, PressureAlerts
from bedwave.streaming.wards import BedBoard, MonitoringSessions, UnitActivity

Args = argparse.Namespace

# The streaming jobs that read Parquet files of messages.
_MESSAGE_JOBS = {
    "ingest": MessageIngest,
    "scan": LiveScan,
    "activity": UnitActivity,
    "beds": BedBoard,
    "sessions": MonitoringSessions,
    "alerts": PressureAlerts,
    "perfusion": PerfusionMinutes,
}


def _build_file_selection(args: Args) -> FileSelection:
    return FileSelection(
        args.listed_under, args.cutoff, args.drive_prefix, args.mount_point
    )


def _build_scan_rules(args: Args) -> ScanRules:
    return ScanRules(tuple(args.label), PressureRange(*args.range), args.require_labels)


def _read_messages(spark: SparkSession, args: Args) -> DataFrame | None:
    return read_parquet(spark, MESSAGES, args.messages) if args.messages else None


def _scan(spark: SparkSession, args: Args) -> None:
    """Scan the listed exports into OUT/summary and OUT/errors."""
    selection = _build_file_selection(args)
    rules = _build_scan_rules(args)
    messages = _read_messages(spark, args)
    if args.batch_size is not None:
        files = scan.list_scan_files(spark, args.manifest, selection, args.first)
        scan.scan_resumably(files, args.out, args.batch_size, messages, rules)
    else:
        scan.run_scan(
            spark,
            args.manifest,
            scan.ScanTargets.under(args.out),
            messages=messages,
            selection=selection,
            rules=rules,
            first_files=args.first,
        )


def _merge(spark: SparkSession, args: Args) -> None:
    """Combine the summary tables, or the error tables, of several runs."""
    (merge_errors if args.errors else merge_summaries)(spark, args.tables, args.out)


def _dedup(spark: SparkSession, args: Args) -> None:
    """Write a summary table without its repeated rows, or only those rows."""
    summary = read_summary(spark, args.summary)
    if args.repeats:
        write_table(batches.find_duplicate_rows(summary), args.out)
    else:
        write_deduplicated(summary, args.out)


def _diff(spark: SparkSession, args: Args) -> None:
    """Write the rows on which two summary tables differ."""
    left = read_summary(spark, args.left)
    right = read_summary(spark, args.right)
    print(
        f"{write_table(batches.diff_summaries(left, right), args.out).count()} rows differ"
    )


def _repair(spark: SparkSession, args: Args) -> None:
    """Replace the shortened paths in a summary table by full ones from the manifest."""
    files = rewrite_paths(
        read_manifest(spark, args.manifest), args.drive_prefix, args.mount_point
    )
    write_table(
        batches.resolve_paths(read_summary(spark, args.summary), files), args.out
    )


def _report(spark: SparkSession, args: Args) -> None:
    """Print how many rows of a summary table qualify, for how many encounters, and where."""
    report = build_qualification_report(read_summary(spark, args.summary)).first()
    print(f"{report.n_passing} of {report.n_rows} rows qualify")
    print(f"encounters: {report.n_encounters}")
    print(f"points of care: {'; '.join(report.points_of_care)}")


def _cohort(spark: SparkSession, args: Args) -> None:
    """Write a cohort's summary rows to OUT/rows and its totals to OUT/totals."""
    rows = cohort.filter_cohort(
        read_summary(spark, args.summary), read_cohort(spark, args.cohort)
    )
    validate_no_overlap(spark, f"{args.out}/totals", [args.summary])
    write_table(
        cohort.compute_cohort_totals(write_table(rows, f"{args.out}/rows")),
        f"{args.out}/totals",
    )


def _traces(spark: SparkSession, args: Args) -> None:
    """Write one recording's trace for each encounter to OUT/traces, and draw it in OUT/plots."""
    for table in ("traces", "trace_errors", "plots"):
        validate_no_overlap(
            spark, f"{args.out}/{table}", filter(None, [args.summary, args.messages])
        )
    nth_last = partial(cohort.nth_last_recording, n=args.nth_last)
    picked = traces.select_cohort_traces(
        cohort.with_encounter_key(
            batches.dedup_rows(read_summary(spark, args.summary))
        ),
        read_cohort(spark, args.cohort),
        messages=_read_messages(spark, args),
        lead=Lead(args.wave, args.channel),
        pick=cohort.first_recording if args.earliest else nth_last,
    )
    traces.write_traces(picked, args.out)
    traces.write_plots(picked, args.out)


def _plots(spark: SparkSession, args: Args) -> None:
    """Draw the trace of every file of each encounter, into OUT/encounter=CSN/plot_no=N."""
    plots = traces.plot_every_file(
        cohort.with_encounter_key(read_summary(spark, args.summary)),
        read_cohort(spark, args.cohort),
        args.out,
        messages=_read_messages(spark, args),
        lead=Lead(args.wave, args.channel),
    )
    n_drawn, n_files = plots.selectExpr("count(picture)", "count(*)").first()
    print(f"drew {n_drawn} of {n_files} files")


def _refresh(spark: SparkSession, args: Args) -> None:
    """Scan, merge with earlier runs, report and extract the cohort, or only some of those."""
    settings = study.Study(
        folder=args.out,
        manifest=args.manifest,
        cohort=args.cohort,
        earlier_batches=tuple(args.earlier),
        messages=args.messages,
        selection=_build_file_selection(args),
        rules=_build_scan_rules(args),
    )
    study.refresh_study(spark, settings, args.stage or tuple(study.STAGES))


def _watch(spark: SparkSession, args: Args) -> None:
    """Run a streaming job on the files that land in a folder. It carries on where it stopped."""
    validate_no_overlap(spark, args.out, [args.landing])
    if args.job == "exports":
        job = InboxScan(spark, args.out)
        feeds = [watch_exports(spark, args.landing)]
    elif args.job == "totals":
        if not args.cohort:
            raise ValueError("the totals job needs --cohort")
        job = LiveCohortTotals(spark, args.out, read_cohort(spark, args.cohort))
        feeds = [read_parquet_stream(spark, STORED_SUMMARIES, args.landing)]
    else:
        job = _MESSAGE_JOBS[args.job](spark, args.out)
        n_feeds = 2 if args.job == "perfusion" else 1
        feeds = [
            read_parquet_stream(spark, MESSAGES, args.landing) for _ in range(n_feeds)
        ]
    job.start(*feeds, every=args.every).awaitTermination()
    job.result().show(truncate=False)


def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query on a data folder, and write its result to OUT/result."""
    query = QUERIES[args.name]
    validate_no_overlap(spark, args.out, [args.data])
    if "out_dir" in inspect.signature(query).parameters:
        query = partial(query, out_dir=args.out)
    write_table(query(spark, args.data), f"{args.out}/result")


def _add_drive_options(parser: argparse.ArgumentParser) -> None:
    defaults = FileSelection()
    add = parser.add_argument
    add(
        "--manifest",
        required=True,
        help="CSV sheet with the columns label, count and file",
    )
    add("--drive-prefix", default=defaults.drive_prefix, help="default: %(default)s")
    add("--mount-point", default=defaults.mount_point, help="default: %(default)s")


def _add_message_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--messages", help="table of the files' rows; without it, they are opened"
    )


def _add_scan_options(parser: argparse.ArgumentParser) -> None:
    _add_drive_options(parser)
    _add_message_option(parser)
    add = parser.add_argument
    cutoff = FileSelection().cutoff
    add(
        "--listed-under", metavar="LABEL", help="only the files listed under this label"
    )
    add(
        "--cutoff",
        type=date.fromisoformat,
        default=cutoff,
        help=f"last day to skip: {cutoff}",
    )
    add(
        "--label",
        action="append",
        default=[],
        help="label to summarize; repeat it for several",
    )
    add(
        "--require-labels",
        action="store_true",
        help="fail a file that lacks one of the labels",
    )
    add(
        "--range",
        type=float,
        nargs=2,
        default=ICP_RANGE,
        metavar=("LOW", "HIGH"),
        help="in mmHg",
    )


def _add_cohort_option(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--cohort", required=required, help="JSON list, or table with a csn column"
    )


def _add_trace_options(parser: argparse.ArgumentParser) -> None:
    _add_cohort_option(parser)
    _add_message_option(parser)
    parser.add_argument("--wave", default=ICP_LEAD.wave_id, help="default: %(default)s")
    parser.add_argument(
        "--channel", default=ICP_LEAD.channel_id, help="default: %(default)s"
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. Each sets ``run`` to the function that does its work."""
    parser = argparse.ArgumentParser(prog="bedwave")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *tables: str, writes: bool = True
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        for table in tables:
            sub.add_argument(table, help="path of a summary table")
        if writes:
            sub.add_argument("--out", required=True, help="where the output goes")
        return sub

    sub = command(_scan)
    _add_scan_options(sub)
    sub.add_argument(
        "--first", type=int, metavar="N", help="a trial on the first N files"
    )
    sub.add_argument(
        "--batch-size", type=int, metavar="N", help="N files at a time, resumably"
    )

    sub = command(_merge)
    sub.add_argument("tables", nargs="+")
    sub.add_argument(
        "--errors", action="store_true", help="the tables are error tables"
    )

    command(_dedup, "summary").add_argument("--repeats", action="store_true")
    command(_diff, "left", "right")
    _add_drive_options(command(_repair, "summary"))
    command(_report, "summary", writes=False)
    _add_cohort_option(command(_cohort, "summary"))
    _add_trace_options(command(_plots, "summary"))

    sub = command(_traces, "summary")
    _add_trace_options(sub)
    choice = sub.add_mutually_exclusive_group()
    choice.add_argument(
        "--earliest", action="store_true", help="take the first recording"
    )
    choice.add_argument(
        "--nth-last", type=int, default=2, metavar="N", help="default: %(default)s"
    )

    sub = command(_refresh)
    _add_scan_options(sub)
    _add_cohort_option(sub)
    sub.add_argument(
        "--earlier", nargs="*", default=[], help="summary tables of earlier runs"
    )
    sub.add_argument(
        "--stage", action="append", choices=study.STAGES, help="default: all"
    )

    sub = command(_watch)
    sub.add_argument("job", choices=["exports", "totals", *_MESSAGE_JOBS])
    sub.add_argument(
        "--landing", required=True, help="gets raw exports, summaries or messages"
    )
    sub.add_argument(
        "--every", help="keep polling, as in '1 minute'; else stop once caught up"
    )
    _add_cohort_option(sub, required=False)

    sub = command(_query)
    sub.add_argument("name", choices=QUERIES, metavar="NAME")
    sub.add_argument("--data", required=True, help="folder with the tables")
    purposes = (
        f"{name}: {query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    sub.epilog = "\n".join(purposes)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("bedwave").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"bedwave: {error}\n")
