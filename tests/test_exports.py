"""Tests for reading raw exports from bytes and from disk. The corrupt files are synthetic."""

import errno
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bedwave.operators.summary import summarize
from bedwave.plans.inbox import ingest_inbox
from bedwave.queries import scan, streams
from bedwave.queries.terms_sql import SCAN_CTES
from bedwave.schemas import ERRORS, EXPORT_NAMES, INBOX, MESSAGES
from bedwave.sources import exports
from bedwave.sources.exports import check_inbox, read_inbox, read_messages
from bedwave.sources.store import BatchStore
from bedwave.sources.tables import read_parquet
from tests.support import (
    assert_rows,
    assert_same_table,
    make_export_table,
    make_df,
    message,
    make_messages_df,
    to_parquet_bytes,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

MESSAGES_IN_FILE = [message(str(n), start=n, csn="7001") for n in range(20)]
VALID_EXPORT = make_export_table(MESSAGES_IN_FILE)


def replace_columns(table: pa.Table = VALID_EXPORT, **columns) -> pa.Table:
    for name, values in columns.items():
        table = table.set_column(table.column_names.index(name), name, values)
    return table


def damaged(table: pa.Table) -> bytes:
    """Return Parquet bytes with a corrupt second row group and an intact footer."""
    content = to_parquet_bytes(table, row_group_size=10)
    offset = (
        pq.read_metadata(pa.BufferReader(content))
        .row_group(1)
        .column(0)
        .data_page_offset
    )
    return content[:offset] + b"\xff" * 12 + content[offset + 12 :]


def make_inbox_df(spark, files: dict):
    return make_df(
        spark, INBOX, [{"file_path": p, "file_bytes": b} for p, b in files.items()]
    )


def test_check_inbox_reports_status_per_file(spark):
    valid_bytes = to_parquet_bytes(VALID_EXPORT)
    drifted = replace_columns(
        NeuronTime=VALID_EXPORT["NeuronTime"].cast(pa.string()), Bed=pa.array(range(20))
    )
    renamed = VALID_EXPORT.rename_columns({"CSN": "csn"})
    cases = {
        "good": (valid_bytes, "ok", 20, []),
        "vanished": (None, "missing_file", None, None),
        "empty": (b"", "unreadable", None, None),
        "junk": (b"PAR1 not really PAR1", "unreadable", None, None),
        "cut": (valid_bytes[:-30], "unreadable", None, None),
        "damaged": (damaged(VALID_EXPORT), "unreadable", None, None),
        "damaged and drifted": (damaged(drifted), "unreadable", None, None),
        "drifted": (to_parquet_bytes(drifted), "bad_schema", 20, ["Bed", "NeuronTime"]),
        "renamed": (to_parquet_bytes(renamed[:0]), "bad_schema", 0, ["CSN"]),
        "no rows": (to_parquet_bytes(VALID_EXPORT[:0]), "no_rows", 0, []),
    }
    inbox = make_inbox_df(spark, {name: case[0] for name, case in cases.items()})
    expected = [(name, *case[1:]) for name, case in cases.items()]
    assert_rows(
        check_inbox(inbox),
        expected,
        "file_path",
        "file_status",
        "n_messages",
        "bad_columns",
    )
    assert_rows(
        read_inbox(inbox).filter("row_index IS NOT NULL"), [("good",)] * 20, "file_path"
    )


def test_compatible_schemas_yield_same_messages(spark):
    variant = replace_columns(
        CSN=VALID_EXPORT["CSN"].cast(pa.uint32()),
        ChannelID=VALID_EXPORT["ChannelID"].cast(pa.int8()),
        WaveLabel=VALID_EXPORT["WaveLabel"].dictionary_encode(),
        Data=VALID_EXPORT["Data"].cast(pa.large_string()),
        NeuronTime=VALID_EXPORT["NeuronTime"].cast(pa.timestamp("ms", "Asia/Tokyo")),
        MeasurementTime=VALID_EXPORT["MeasurementTime"].cast(
            pa.timestamp("ns", "America/Lima")
        ),
    ).append_column("Gain", pa.array([1.5] * 20))
    content = to_parquet_bytes(
        variant.select(variant.column_names[::-1]), row_group_size=7
    )
    messages = read_inbox(
        make_inbox_df(spark, {MESSAGES_IN_FILE[0]["file_path"]: content})
    )
    assert_same_table(
        messages.select(*MESSAGES), make_messages_df(spark, MESSAGES_IN_FILE)
    )


def test_nanoseconds_are_rounded_down(spark):
    table = replace_columns(
        VALID_EXPORT[:3], NeuronTime=pa.array([1999, -1, None], pa.timestamp("ns"))
    )
    expected_times = [
        datetime(1970, 1, 1, 0, 0, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    messages = read_inbox(make_inbox_df(spark, {"file": to_parquet_bytes(table)}))
    assert_rows(messages, enumerate(expected_times), "row_index", "neuron_time")


def test_reingestion_adds_only_new_or_repaired_files(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    valid_bytes = to_parquet_bytes(VALID_EXPORT)
    first_run = ingest_inbox(
        make_inbox_df(spark, {"a": valid_bytes, "b": valid_bytes[:50], "c": None}),
        store,
    )
    assert first_run.messages.count() == 20
    assert_rows(
        first_run.errors,
        [("b", "unreadable"), ("c", "missing_file")],
        "file_path",
        "error_code",
    )
    for _ in range(2):
        rerun = ingest_inbox(
            make_inbox_df(spark, {"a": valid_bytes, "b": valid_bytes, "c": None}), store
        )
        assert_rows(rerun.messages.groupBy("file_path").count(), [("a", 20), ("b", 20)])
        assert_rows(rerun.errors, [("c",)], "file_path")


@pytest.mark.parametrize(("n_failures", "error_code"), [(2, None), (3, "unreadable")])
def test_retries_transient_io_errors(
    spark, tmp_path, monkeypatch, n_failures, error_code
):
    content = to_parquet_bytes(make_export_table([message()]))
    attempts_dir = tmp_path / "tries"
    attempts_dir.mkdir()

    def flaky_open(path):
        n_attempts = len(list(attempts_dir.iterdir()))
        (attempts_dir / str(n_attempts)).touch()
        # The first call only reads the footer.
        if 1 <= n_attempts <= n_failures:
            raise OSError(errno.ETIMEDOUT, "the drive is busy")
        return pa.BufferReader(content)

    monkeypatch.setattr(exports, "open_path", flaky_open)
    monkeypatch.setattr(exports, "RETRY_SECONDS", (0, 0))
    files = make_df(spark, {"file_path": "string"}, [{"file_path": "busy"}])
    assert_rows(read_messages(files), [(error_code,)], "error_code")


def test_reads_files_from_disk_in_splits(spark, tmp_path):
    export_dir = tmp_path / "RÉA, [bay 2] 5%"
    export_dir.mkdir()
    contents = {
        "long": to_parquet_bytes(VALID_EXPORT, row_group_size=3),
        "damaged": damaged(VALID_EXPORT),
        "junk": b"junk",
        "no rows": to_parquet_bytes(VALID_EXPORT[:0]),
        "no data": to_parquet_bytes(VALID_EXPORT.drop_columns("Data")),
    }
    for name, content in contents.items():
        (export_dir / name).write_bytes(content)
    paths = [
        {"file_path": str(export_dir / name)} for name in [*contents, "long", "gone"]
    ]
    messages = read_messages(
        make_df(spark, {"file_path": "string"}, paths), part_rows=5
    )

    expected = [
        row | {"file_path": str(export_dir / "long")} for row in MESSAGES_IN_FILE
    ]
    assert_same_table(
        messages.filter("file_path LIKE '%long'").select(*MESSAGES),
        make_messages_df(spark, expected),
    )
    error_codes = {"damaged": "unreadable", "junk": "unreadable"}
    error_codes |= {"no data": "bad_schema", "gone": "missing_file"}
    summary, errors = summarize(messages)
    assert_rows(
        summary, [(str(export_dir / "long"), [20])], "file_path", "channel_rows"
    )
    assert_rows(
        errors,
        [(str(export_dir / n), c) for n, c in error_codes.items()],
        "file_path",
        "error_code",
    )


@pytest.fixture(scope="module")
def unpacked(data_root, tmp_path_factory) -> tuple[str, str, dict[str, str]]:
    """Return the sample data directory, a directory of DuckDB-read messages, and file statuses."""
    data_dir = f"{data_root}/sf0.01"
    output_dir = tmp_path_factory.mktemp("unpacked")
    messages, statuses = [], {}
    with duckdb.connect() as conn:
        for index, (path, content) in enumerate(
            collect_sorted_rows(run_sql("FROM inbox_files", data_dir))
        ):
            file = output_dir / f"{index}.export"
            file.write_bytes(content or b"")
            try:
                conn.execute(
                    f"CREATE OR REPLACE TABLE raw AS FROM read_parquet('{file}')"
                )
            except duckdb.Error:
                statuses[path] = "missing_file" if content is None else "unreadable"
                continue
            dtypes = {
                name: dtype
                for name, dtype, *_ in conn.execute("DESCRIBE raw").fetchall()
            }
            columns = []
            for column, name in EXPORT_NAMES.items():
                dtype = dtypes.get(name, "")
                if name.endswith("Time") and dtype.startswith("TIMESTAMP"):
                    columns.append(
                        f"make_timestamp(epoch_ns({name}) // 1000) AS {column}"
                    )
                elif not name.endswith("Time") and (
                    dtype == "VARCHAR"
                    or (name in ("WaveID", "ChannelID", "CSN") and "INT" in dtype)
                ):
                    columns.append(f"{name}::VARCHAR AS {column}")
            if len(columns) < len(EXPORT_NAMES):
                statuses[path] = "bad_schema"
                continue
            rows = pa.table(
                conn.sql(f"SELECT {', '.join(columns)} FROM raw")
            ).to_pylist()
            messages += [
                row | {"file_path": path, "row_index": n} for n, row in enumerate(rows)
            ]
            statuses[path] = "ok" if rows else "no_rows"
    return data_dir, write_tables(output_dir, wave_messages=messages), statuses


def get_expected_failures(message_dir: str, statuses: dict[str, str]) -> dict[str, str]:
    faults_sql = (
        f"WITH {SCAN_CTES} SELECT file_path, fault FROM files WHERE fault IS NOT NULL"
    )
    read_failures = {
        path: status
        for path, status in statuses.items()
        if status not in ("ok", "no_rows")
    }
    return read_failures | dict(collect_sorted_rows(run_sql(faults_sql, message_dir)))


def test_validates_sample_inbox(spark, unpacked, tmp_path):
    data_dir, _, statuses = unpacked
    validated = scan.validate_inbox_files(spark, data_dir, str(tmp_path))
    assert_rows(validated, statuses.items(), "file_path", "file_status")
    failures = [item for item in statuses.items() if item[1] not in ("ok", "no_rows")]
    assert_rows(
        read_parquet(spark, ERRORS, f"{tmp_path}/errors"),
        failures,
        "file_path",
        "error_code",
    )


def test_ingests_sample_inbox(spark, unpacked):
    data_dir, message_dir, _ = unpacked
    assert_same_table(
        scan.ingest_inbox_files(spark, data_dir),
        run_sql("FROM wave_messages", message_dir),
    )


def test_scans_sample_inbox(spark, unpacked, tmp_path):
    data_dir, message_dir, statuses = unpacked
    summary = scan.scan_inbox_files(spark, data_dir, str(tmp_path))
    assert_same_table(summary, run_sql(f"WITH {SCAN_CTES} FROM summary", message_dir))
    errors = read_parquet(spark, ERRORS, f"{tmp_path}/errors")
    assert_rows(
        errors,
        get_expected_failures(message_dir, statuses).items(),
        "file_path",
        "error_code",
    )


def test_scans_sample_inbox_as_stream(spark, unpacked):
    data_dir, message_dir, statuses = unpacked
    totals_sql = f"""WITH {SCAN_CTES}
        SELECT file_path, count(*) AS n, count(*) FILTER (verdict = 'pass'),
            sum(icp_time_us)::BIGINT
        FROM summary GROUP BY 1"""
    totals = {
        path: metrics
        for path, *metrics in collect_sorted_rows(run_sql(totals_sql, message_dir))
    }
    failures = get_expected_failures(message_dir, statuses)
    expected = [
        (p, failures.get(p, "summarized"), *totals.get(p, (0, 0, 0))) for p in statuses
    ]
    assert_rows(streams.stream_inbox_scan(spark, data_dir), expected)
