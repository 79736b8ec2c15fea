"""Render traces as SVG on the executors, so that a whole cohort can be inspected visually."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedwave.operators.traces import compute_envelope

_WIDTH, _HEIGHT = 1000, 240

_SVG_TEMPLATE = (
    f"<svg xmlns='http://www.w3.org/2000/svg' viewBox='-70 -30 {_WIDTH + 90} {_HEIGHT + 60}'"
    " font-family='sans-serif' font-size='12'>"
    "<text y='-14'>%s</text>"
    "<g text-anchor='end'>"
    "<text x='-8' y='4'>%.1f</text>"
    f"<text x='-8' y='{_HEIGHT // 2 + 4}'>mmHg</text>"
    f"<text x='-8' y='{_HEIGHT + 4}'>%.1f</text>"
    f"<text x='{_WIDTH}' y='{_HEIGHT + 20}'>%d samples</text>"
    "</g>"
    f"<path d='M0 0V{_HEIGHT}H{_WIDTH}' fill='none' stroke='silver'/>"
    "<polyline points='%s' fill='none' stroke='steelblue' stroke-linejoin='round'/>"
    "</svg>"
)


def _escape_xml(text: Column) -> Column:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.regexp_replace(text, r"[\p{Cntrl}\x{FFFE}\x{FFFF}]", " ")


def plot_traces(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Render one ``svg`` plot per trace, titled with its keys. Non-finite samples are excluded.

    Each pixel column shows the min and max of its samples, which preserves spikes and keeps the
    plot small regardless of trace length. ``n_samples`` counts the finite samples out of
    ``trace_length``; if there are none, ``svg`` is null.
    """
    finite_value = F.expr("if(abs(sample_value) < double('inf'), sample_value, NULL)")
    bucket = F.when(
        F.col("n_samples") > 0, F.struct("bucket_no", "min_value", "max_value")
    )
    group_by = [*keys, "trace_length"]
    traces = compute_envelope(
        samples.withColumn("sample_value", finite_value), group_by, _WIDTH
    ).groupBy(group_by)
    traces = traces.agg(
        F.sum("n_samples").alias("n_samples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sort_array(F.collect_list(bucket)).alias("columns"),
    )
    max_value = F.col("max_value")
    min_value = F.col("min_value")

    def scale_y(value: Column) -> Column:
        return _HEIGHT * F.coalesce(
            F.try_divide(max_value - value, max_value - min_value), F.lit(0.5)
        )

    def format_segment(bucket: Column) -> Column:
        y_low = scale_y(bucket["min_value"])
        y_high = scale_y(bucket["max_value"])
        return F.format_string(
            "%1$d,%2$.1f %1$d,%3$.1f", bucket["bucket_no"], y_low, y_high
        )

    title = _escape_xml(F.concat_ws(": ", *keys))
    points = F.array_join(F.transform("columns", format_segment), " ")
    svg = F.format_string(
        _SVG_TEMPLATE, title, max_value, min_value, "n_samples", points
    )
    return traces.withColumn("svg", F.when(F.col("n_samples") > 0, svg)).drop("columns")
