"""Schemas for all input and output tables, as mappings of column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Maps each message column to its source column in the raw export files.
EXPORT_NAMES = {
    "wave_label": "WaveLabel",
    "wave_id": "WaveID",
    "channel_id": "ChannelID",
    "csn": "CSN",
    "point_of_care": "PointOfCare",
    "room_bed": "RoomBed",
    "bed": "Bed",
    "facility": "Facility",
    "device_attributes": "DeviceAttributes",
    "neuron_time": "NeuronTime",
    "measurement_time": "MeasurementTime",
    "data_type": "DataType",
    "sample_data": "Data",
}

MESSAGES = {
    "file_path": "string",
    "row_index": "bigint",
    "wave_label": "string",
    "wave_id": "string",
    "channel_id": "string",
    "csn": "string",
    "point_of_care": "string",
    "room_bed": "string",
    "bed": "string",
    "facility": "string",
    "device_attributes": "string",
    "neuron_time": "timestamp_ntz",
    "measurement_time": "timestamp_ntz",
    "data_type": "string",
    "sample_data": "string",
}

SUMMARY = {
    "csn": "array<string>",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "icp_time_us": "bigint",
    "device_attribute": "array<string>",
    "wave_label": "string",
    "device_id": "array<string>",
    "point_of_care": "array<string>",
    "facility": "array<string>",
    "room": "array<string>",
    "bed": "array<string>",
    "channel_ids": "array<int>",
    "channel_means": "array<double>",
    "channel_medians": "array<double>",
    "channel_mins": "array<double>",
    "channel_maxs": "array<double>",
    "channel_rows": "array<bigint>",
    "verdict": "string",
    "file_path": "string",
}

ERRORS = {"file_path": "string", "error_code": "string", "error_detail": "string"}
MANIFEST = {"wave_label": "string", "label_count": "bigint", "file_path": "string"}
INBOX = {"file_path": "string", "file_bytes": "binary"}
COHORT = {"csn": "string"}
STORED_SUMMARIES = {"batch_id": "bigint", "scan_mode": "string", **SUMMARY}
STORED_ERRORS = {"batch_id": "bigint", **ERRORS}

REVIEWS = {
    "review_id": "bigint",
    "file_path": "string",
    "wave_label": "string",
    "channel_id": "string",
    "reviewed_at": "timestamp_ntz",
    "is_icp": "boolean",
}

# Tables in a data directory, each stored as NAME.parquet.
TABLES = {
    "wave_messages": MESSAGES,
    "wave_manifest": MANIFEST,
    "inbox_files": INBOX,
    "stored_summaries": STORED_SUMMARIES,
    "stored_errors": STORED_ERRORS,
    "cohort_encounters": COHORT,
    "channel_reviews": REVIEWS,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
