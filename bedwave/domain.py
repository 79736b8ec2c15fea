"""Domain types and constants for the exports, and default scan settings."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple


class Lead(NamedTuple):
    """A signal's monitor-assigned IDs. IDs are strings, so channel ``02`` differs from ``2``."""

    wave_id: str
    channel_id: str


class PressureRange(NamedTuple):
    """An inclusive pressure range in mmHg."""

    low: float
    high: float


# Monitor label and lead IDs for the pressure signals, and the accepted ICP range.
PRESSURE_LABEL = "Unspecified Invasive Blood Pressure Waveform (P)"
ICP_LEAD = Lead(wave_id="51920", channel_id="2")
ARTERIAL_LEAD = Lead(wave_id="40310", channel_id="1")
ICP_RANGE = PressureRange(low=0, high=25)

# Only exports dated after the cutoff are scanned. The manifest's drive maps to the mount point.
CUTOFF = date(2025, 5, 1)
DRIVE_PREFIX = "W:"
MOUNT_POINT = "/Volumes"

# Possible verdicts for a recording.
PASS = "pass"
MEAN_CRIT_UNMET = "mean_crit_unmet"

# Reasons for rejecting a file, in priority order. Only the first that applies is reported.
ERROR_CODES = (
    "missing_file",
    "unreadable",
    "bad_schema",
    "missing_label",
    "unknown_type",
    "bad_sample",
    "bad_channel_id",
)

# Key columns for each entity.
RECORDING_KEYS = ("file_path", "wave_label")
CHANNEL_KEYS = ("file_path", "wave_label", "channel_id")
PRESSURE_CHANNEL_KEYS = ("file_path", "channel_id")
UNIT_KEYS = ("facility", "point_of_care")
BED_KEYS = ("facility", "point_of_care", "room_bed")

# Sort order of the messages within a file. Null timestamps sort first.
TIME_ORDER = ("neuron_time", "row_index")


@dataclass(frozen=True)
class FileSelection:
    """Settings for filtering manifest rows and mapping their paths to local paths.

    Attributes:
        label: keep only the files that are listed under this label; ``None`` keeps all.
        cutoff: keep only the files that are dated strictly after this day.
        drive_prefix: the prefix that ``mount_point`` replaces; ``None`` leaves paths unchanged.
        mount_point: where the drive is mounted on the cluster.
    """

    label: str | None = None
    cutoff: date = CUTOFF
    drive_prefix: str | None = DRIVE_PREFIX
    mount_point: str = MOUNT_POINT


@dataclass(frozen=True)
class ScanRules:
    """Label selection and validation rules for a scan.

    Attributes:
        labels: the labels to summarize; if empty, every label in the file.
        valid_range: a channel is valid if its mean lies in this range.
        require_labels: reject a file if it is missing any of ``labels``.
    """

    labels: tuple[str, ...] = ()
    valid_range: PressureRange = ICP_RANGE
    require_labels: bool = False
