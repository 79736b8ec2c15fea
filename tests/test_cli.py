"""End-to-end CLI tests, from a manifest and export files on a drive to plot-ready traces."""

import shutil

import pytest

from bedwave.cli import main
from bedwave.streaming.exports import InboxScan
from tests.support import (
    assert_rows,
    make_export_table,
    message,
    to_parquet_bytes,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Create and scan a drive with three valid exports, one corrupt file and one missing file."""
    site_dir = tmp_path_factory.mktemp("site")
    exports = {
        2: [message("7,9", start=1), message("3,5", start=0)],
        3: [message("90", start=10)],
        4: [message("12", start=20, csn="B", point_of_care="OR")],
    }
    for day, messages in exports.items():
        (site_dir / f"w-2025-05-0{day}.parquet").write_bytes(
            to_parquet_bytes(make_export_table(messages))
        )
    (site_dir / "w-2025-05-05.parquet").write_bytes(b"junk")
    manifest_lines = [f"P,1,Z:\\w-2025-05-0{day}.parquet" for day in range(1, 7)]
    (site_dir / "labels.csv").write_text(
        "\n".join(["label,count,file", *manifest_lines])
    )
    run(f"scan {drive(site_dir)} --out {site_dir}/full")
    return site_dir


def run(command: str) -> None:
    main(command.split())


def drive(site_dir) -> str:
    return (
        f"--manifest {site_dir}/labels.csv --drive-prefix Z: --mount-point {site_dir}"
    )


def test_scan_and_report(spark, site, capsys):
    expected_codes = zip(["missing_file", "unreadable"])
    assert_rows(spark.read.parquet(f"{site}/full/errors"), expected_codes, "error_code")
    run(f"report {site}/full/summary")
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == [
        "2 of 3 rows qualify",
        "encounters: 2",
        "points of care: ICU; OR",
    ]


def test_merging_trial_run_and_deduplicating_matches_full_run(
    spark, site, tmp_path, capsys
):
    run(f"scan {drive(site)} --first 2 --batch-size 1 --out {tmp_path}/trial")
    assert spark.read.parquet(f"{tmp_path}/trial/errors").isEmpty()
    run(f"merge {site}/full/summary {tmp_path}/trial/summary --out {tmp_path}/merged")
    run(f"dedup {tmp_path}/merged --repeats --out {tmp_path}/repeats")
    assert spark.read.parquet(f"{tmp_path}/repeats").count() == 4
    run(f"dedup {tmp_path}/merged --out {tmp_path}/distinct")
    for table in ("merged", "distinct"):
        run(f"diff {tmp_path}/{table} {site}/full/summary --out {tmp_path}/diff")
    assert capsys.readouterr().out == "2 rows differ\n0 rows differ\n"


def test_cohort_totals_and_traces(spark, site, tmp_path):
    for command in ("cohort", "traces"):
        run(f'{command} {site}/full/summary --cohort ["A"] --out {tmp_path}')
    totals_df = spark.read.parquet(f"{tmp_path}/totals")
    assert_rows(totals_df, [("A", 2_000_000, 2)], "csn", "total_icp_time_us", "n_rows")
    traces_df = spark.read.parquet(f"{tmp_path}/traces")
    assert_rows(traces_df, enumerate([3, 5, 7, 9]), "sample_index", "sample_value")


def test_plots_every_cohort_file(spark, site, tmp_path, capsys):
    run(f'plots {site}/full/summary --cohort ["A"] --out {tmp_path}')
    assert capsys.readouterr().out == "drew 2 of 2 files\n"


def test_bare_filenames_cause_trace_errors_and_repair_restores_paths(
    spark, site, tmp_path
):
    summary_df = spark.read.parquet(f"{site}/full/summary")
    summary_df.withColumn(
        "file_path", summary_df.file_path.substr(-20, 20)
    ).write.parquet(f"{tmp_path}/bare")
    run(f'traces {tmp_path}/bare --cohort ["B"] --earliest --out {tmp_path}')
    errors_df = spark.read.parquet(f"{tmp_path}/trace_errors")
    assert_rows(
        errors_df, [("w-2025-05-04.parquet", "missing_file")], "file_path", "error_code"
    )
    run(f"repair {tmp_path}/bare {drive(site)} --out {tmp_path}/repaired")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/repaired"),
        collect_sorted_rows(summary_df),
        *summary_df.columns,
    )


def test_refresh_with_custom_range(spark, site, tmp_path):
    earlier_option = f"--earlier {site}/full/summary"
    run(
        f'refresh {drive(site)} {earlier_option} --range 0 100 --cohort ["A"] --out {tmp_path}'
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/report"), [(4, 3, 2, ["ICU", "OR"])])


def test_watch_scans_new_exports_incrementally(spark, site, tmp_path, capsys):
    landing_dir = tmp_path / "bay [2] 5%"
    landing_dir.mkdir()
    for day in (2, 5):
        shutil.copy(site / f"w-2025-05-0{day}.parquet", landing_dir / f"{day}.parquet")
        main(
            [
                "watch",
                "exports",
                "--landing",
                str(landing_dir),
                "--out",
                f"{tmp_path}/job",
            ]
        )
    expected = [
        (f"{landing_dir}/2.parquet", "summarized", 1),
        (f"{landing_dir}/5.parquet", "unreadable", 0),
    ]
    result_df = InboxScan(spark, f"{tmp_path}/job").result()
    assert_rows(result_df, expected, "file_path", "outcome", "n_passing")
    assert "unreadable" in capsys.readouterr().out


def test_named_query_writes_result_and_tables(spark, untidy_dir, tmp_path):
    run(f"query dedup_summaries --data {untidy_dir} --out {tmp_path}")
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "deduplicated",
        "result",
    ]


def test_rejects_output_path_that_would_overwrite_input(spark, site, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(f"dedup {site}/full/summary --out {site}/full")
    assert "would damage" in capsys.readouterr().err
    assert spark.read.parquet(f"{site}/full/summary").count() == 3
