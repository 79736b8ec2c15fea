"""Shared filter predicates for messages and summaries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedwave.domain import ICP_RANGE, PASS, PRESSURE_LABEL, Lead, PressureRange


def has_label(labels: Sequence[str] = ()) -> Column:
    """Check whether the row has one of the labels, or any label if none are given."""
    label = F.col("wave_label")
    return label.isin(*labels) if labels else label.isNotNull()


def is_pressure() -> Column:
    """Check whether the row has the label under which monitors export ICP."""
    return F.col("wave_label") == PRESSURE_LABEL


def is_lead(lead: Lead) -> Column:
    """Check whether the message belongs to the lead."""
    return (F.col("wave_id") == lead.wave_id) & (F.col("channel_id") == lead.channel_id)


def is_passing() -> Column:
    """Check whether the summary row qualifies as ICP."""
    return F.col("verdict") == PASS


def in_range(pressure: Column, valid_range: PressureRange = ICP_RANGE) -> Column:
    """Check whether the pressure is within the inclusive range; false for null and NaN."""
    return F.coalesce(pressure.between(*valid_range), F.lit(False))
