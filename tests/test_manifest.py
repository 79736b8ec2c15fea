"""Tests for manifest parsing and file selection."""

from datetime import date

import pytest

from bedwave.domain import FileSelection
from bedwave.operators.manifest import (
    limit_files,
    rewrite_paths,
    select_files,
    with_file_date,
)
from bedwave.schemas import MANIFEST
from bedwave.sources.manifest import read_manifest, write_manifest
from tests.support import assert_rows, assert_same_table, make_df


def make_manifest_df(spark, *paths, label="P"):
    return make_df(
        spark, MANIFEST, [{"wave_label": label, "file_path": path} for path in paths]
    )


def test_file_date_requires_valid_date_suffix(spark):
    expected_dates = {
        "w-a-2025-5-3.parquet": date(2025, 5, 3),
        "/parquet/w-2025-05-04.parquet": date(2025, 5, 4),
        "w-002024-002-029": date(2024, 2, 29),
        "1-1-1.parquet": date(1, 1, 1),
    }
    invalid_paths = [
        *[
            "w-2025-05-02-copy.parquet",
            "w-2025-02-30.parquet",
            "w-0-1-1",
            "w-10000-1-1",
            "05-02",
        ],
        *[
            "w-2025-05-02.parquet.parquet",
            "w-2025-05-02\n",
            "w-2025-+5-2",
            "w-２０２５-5-2",
            "",
            None,
        ],
    ]
    assert_rows(
        with_file_date(make_manifest_df(spark, *expected_dates, *invalid_paths)),
        expected_dates.items(),
        "file_path",
        "file_date",
    )


def test_only_the_first_drive_prefix_is_replaced(spark):
    local_paths = {
        r"W:\a\b": "/Volumes/a/b",
        r"W:\zip of W:\b": "/Volumes/zip of W:/b",
        r"é\W:\b": "é//Volumes/b",
        r"w:\a": "w:/a",
    }
    assert_rows(
        rewrite_paths(make_manifest_df(spark, *local_paths)),
        zip(local_paths.values()),
        "file_path",
    )
    assert_rows(
        rewrite_paths(make_manifest_df(spark, *local_paths), None),
        zip(local_paths),
        "file_path",
    )


def test_selects_distinct_files_after_cutoff(spark):
    manifest = make_manifest_df(
        spark, r"Z:\w-2024-01-02", "/mnt/w-2024-01-02", r"Z:\w-2024-01-01"
    )
    manifest = manifest.union(
        make_manifest_df(spark, r"Z:\w-2024-01-02", r"Z:\v-2024-01-03", label="ECG")
    )
    settings = {"cutoff": date(2024, 1, 1), "drive_prefix": "Z:", "mount_point": "/mnt"}
    pressure_files = select_files(manifest, FileSelection(label="P", **settings))
    assert_rows(pressure_files, [("/mnt/w-2024-01-02", date(2024, 1, 2))])
    all_files = select_files(manifest, FileSelection(**settings))
    assert all_files.count() == 2
    assert_rows(limit_files(all_files, 1), [("/mnt/v-2024-01-03",)], "file_path")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        'CO₂, "side"',
        " padded ",
        "",
        None,
        "W:\\ends\\",
        "two\nlines",
        "#hash",
        '"',
    ]
    rows = [
        {"wave_label": text, "label_count": count or None, "file_path": text}
        for count, text in enumerate(texts)
    ]
    manifest = make_df(spark, MANIFEST, rows)
    csv_path = str(tmp_path / "sheet [1] 5%")
    write_manifest(manifest, csv_path)
    assert_same_table(read_manifest(spark, csv_path), manifest)


def test_reads_csv_exported_from_spreadsheet(spark, tmp_path):
    csv_path = tmp_path / "labels.csv"
    csv_path.write_bytes(
        '\ufefflabel,count,file\r\n"a, b",many,W:\\x\r\nP,3,\r\n'.encode()
    )
    assert_rows(
        read_manifest(spark, str(csv_path)), [("a, b", None, "W:\\x"), ("P", 3, None)]
    )


def test_resolves_columns_by_name(spark, tmp_path):
    csv_path = tmp_path / "labels.csv"
    csv_path.write_text(
        ',file,"note, if any",label,count\n0,w-2025-06-01,"a ""b""",P,1\n'
    )
    assert_rows(read_manifest(spark, str(csv_path)), [("P", 1, "w-2025-06-01")])


def test_rejects_csv_with_missing_column(spark, tmp_path):
    csv_path = tmp_path / "labels.csv"
    csv_path.write_text("path,count,label\nw-2025-06-01,1,P\n")
    with pytest.raises(ValueError, match="lacks the column file"):
        read_manifest(spark, str(csv_path))


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("file,count,label\nw-2025-06-01,1,P\n")
    (tmp_path / "other.csv").write_text("label,count,file\nP,1,w-2025-06-01\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_manifest(spark, str(tmp_path)).collect()
