"""Tests for SVG trace plots."""

from xml.etree import ElementTree

import pytest

from bedwave.operators.traces import build_file_traces, get_keyed_recordings
from bedwave.plans.traces import TRACE_KEYS, plot_every_file, write_plots
from bedwave.queries.traces import cohort_trace_plots, encounter_file_plots
from bedwave.queries.traces_sql import COHORT_TRACE_EXPORT, FILE_PLOT_FIGURES
from bedwave.sources.cohort import read_cohort
from tests.support import (
    assert_rows,
    assert_same_table,
    message,
    make_messages_df,
    collect_sorted_rows,
    run_sql,
)


def parse_svg_points(svg: str) -> list[tuple[float, ...]]:
    points_attr = ElementTree.fromstring(svg).find("{*}polyline").get("points")
    return [tuple(map(float, point.split(","))) for point in points_attr.split()]


def test_downsampling_preserves_single_spike(spark, tmp_path):
    flat_samples = ",".join(["10"] * 5000)
    bursts = [message(flat_samples, 0), message("80,NaN", 1), message(flat_samples, 2)]
    bursts.append(message("7", csn='<B> & "é"\n'))
    plots = write_plots(
        build_file_traces(make_messages_df(spark, bursts), TRACE_KEYS), str(tmp_path)
    )
    (_, single_sample_svg), (_, spike_svg) = collect_sorted_rows(plots, "csn", "svg")
    assert len(parse_svg_points(spike_svg)) == 2000
    assert [point for point in parse_svg_points(spike_svg) if point[1] != 240] == [
        (499, 0)
    ]
    assert parse_svg_points(single_sample_svg) == [(0, 120), (0, 120)]
    assert {
        file.read_text().strip() for file in tmp_path.glob("plots/*/[!.]*.svg")
    } == {single_sample_svg, spike_svg}


@pytest.mark.parametrize("place", ["plots", "plots/encounter=A"])
def test_refuses_to_overwrite_plot_directory_with_unrelated_files(
    spark, tmp_path, place
):
    traces = build_file_traces(make_messages_df(spark, [message()]), TRACE_KEYS)
    for _ in range(2):
        write_plots(traces, str(tmp_path))
    (tmp_path / place / "notes.txt").write_text("keep me")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="would damage"):
        write_plots(traces, str(tmp_path))
    assert set(tmp_path.rglob("*")) == paths_before


def test_plots_each_exported_trace(spark, untidy_dir):
    stats_sql = f"""
        SELECT csn, file_path, count(*) AS n_samples,
            min(sample_value) AS min_value, max(sample_value) AS max_value
        FROM ({COHORT_TRACE_EXPORT}) WHERE isfinite(sample_value) GROUP BY ALL"""
    assert_same_table(
        cohort_trace_plots(spark, untidy_dir).drop("svg"),
        run_sql(stats_sql, untidy_dir),
    )


def test_writes_one_plot_per_file_with_finite_samples(spark, tmp_path):
    samples = {"c": "1,2,NaN", "b": "3", "blank": "NaN", "a": "4,9"}
    bursts = [
        message(samples[name], start, file_path=name)
        for start, name in enumerate(samples)
    ]
    messages = make_messages_df(
        spark, [*bursts, message(start=9, file_path="other", channel_id="3")]
    )
    cohort = read_cohort(spark, '["A", "A"]')
    plots = plot_every_file(
        get_keyed_recordings(messages), cohort, str(tmp_path), messages=messages
    )
    expected = [("c", 1, 3, 2), ("b", 2, 1, 3), ("blank", 3, 1, None), ("a", 4, 2, 9)]
    expected.append(("other", 5, 0, None))
    assert_rows(plots, expected, "file_path", "plot_no", "n_samples", "max_value")
    files = tmp_path.glob("encounter=A/*/[!.]*.svg")
    written_svgs = {file.parent.name: file.read_text().strip() for file in files}
    returned_svgs = {
        f"plot_no={n}": svg
        for n, svg in collect_sorted_rows(plots, "plot_no", "picture")
        if svg
    }
    assert (
        written_svgs == returned_svgs
        and len(returned_svgs) == 3
        and ">A: a: 4<" in returned_svgs["plot_no=4"]
    )


def test_file_plots_include_every_cohort_file(spark, data_root, untidy_dir):
    for data_dir in (f"{data_root}/sf0.001", untidy_dir):
        plots = encounter_file_plots(spark, data_dir)
        assert_same_table(plots.drop("picture"), run_sql(FILE_PLOT_FIGURES, data_dir))
        assert all(
            parse_svg_points(row.picture)
            for row in plots.dropna(subset="min_value").collect()
        )
