"""Aggregate messages by channel, and validate channels and files.

Samples are read once and never shuffled. Messages are reduced to *partial aggregates*: sums, minima
and maxima that can be merged in any order. Channels and files are then validated from these
aggregates, so batch and streaming jobs share the same rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedwave.distributed.blocks import row_block_id
from bedwave.distributed.joins import join_lookup, join_null_safe
from bedwave.distributed.ordering import exact_medians
from bedwave.domain import (
    CHANNEL_KEYS,
    ERROR_CODES,
    ICP_RANGE,
    RECORDING_KEYS,
    PressureRange,
    ScanRules,
)
from bedwave.functions.aggregates import (
    max_ignore_nan,
    union_sorted_sets,
    collect_sorted_set,
)
from bedwave.functions.arrays import sorted_median
from bedwave.functions.conditions import has_label, in_range, is_pressure
from bedwave.functions.samples import MIXED_TYPE, channel_number, is_known_type
from bedwave.operators.messages import (
    decode_samples,
    with_message_mean,
    with_message_span,
    with_sample_checks,
)
from bedwave.sources.storage import materialize

# Maximum number of values (message means or blocks) collected into one task per channel.
MEANS_PER_TASK = 500_000

# Floating-point sums are order-dependent, which could flip a verdict at the range boundary, so means
# are summed as decimals. The residual that the decimal cannot represent is summed separately to avoid
# losing precision: digits beyond the 18th place, means of a billion or more, infinities and NaN.
_DECIMAL_MEAN = "nvl(TRY_CAST(message_mean AS DECIMAL(27, 18)), 0BD)"

# Metric name -> (data type, merge function, per-message expression).
_FIGURES = {
    "n_messages": ("bigint", "sum", "1"),
    "n_means": ("bigint", "sum", "int(message_mean IS NOT NULL)"),
    "mean_total": (
        "decimal(38, 18)",
        "sum",
        f"CAST({_DECIMAL_MEAN} AS DECIMAL(38, 18))",
    ),
    "mean_rest": ("double", "sum", f"message_mean - double({_DECIMAL_MEAN})"),
    "span_us": ("decimal(38, 0)", "sum", "CAST(span_us AS DECIMAL(38, 0))"),
    "start_time": ("timestamp_ntz", "min", "neuron_time"),
    "end_time": ("timestamp_ntz", "max", "measurement_time"),
    "row_breaking_own_type": ("bigint", "min", "if(breaks_own_type, row_index, NULL)"),
    "row_breaking_float": ("bigint", "min", "if(breaks_float, row_index, NULL)"),
}
TALLY_KEYS = (*CHANNEL_KEYS, "data_type")
TALLY = {key: "string" for key in TALLY_KEYS} | {
    name: spec[0] for name, spec in _FIGURES.items()
}


def _channel_agg_exprs() -> list[Column]:
    return [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (_, agg_func, expr) in _FIGURES.items()
    ]


def _error_struct_sql(code: str, detail: str) -> str:
    """Build SQL for an error struct that sorts by precedence, or null if the code is null."""
    precedence = f"array_position(array{ERROR_CODES}, {code}) AS precedence"
    error_struct = (
        f"struct({precedence}, {code} AS error_code, {detail} AS error_detail)"
    )
    return f"if({code} IS NULL, NULL, {error_struct})"


def _sample_type(declared_types: Column) -> Column:
    return F.when(F.array_size(declared_types) > 1, MIXED_TYPE).otherwise(
        F.get(declared_types, 0)
    )


def _select_by_sample_type(as_float: Column, as_declared: Column) -> Column:
    return F.when(F.col("sample_type") == MIXED_TYPE, as_float).otherwise(as_declared)


def with_message_metrics(messages: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Add each message's mean, span and sample checks.

    Messages with other labels have their label set to null and are not decoded. They are retained
    because their timestamps count toward the file's time span.
    """
    is_selected = has_label(labels)
    cols_to_mask = ("wave_label", "channel_id", "data_type", "sample_data")
    masked = messages.withColumns(
        {name: F.when(is_selected, F.col(name)) for name in cols_to_mask}
    )
    return with_message_mean(
        with_message_span(with_sample_checks(decode_samples(masked)))
    )


def resolve_sample_type(checked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Resolve the sample type of each group of checked messages and count those that violate it.

    A group uses its only declared type, or float if it declares several; null counts as a type.
    """
    groups = checked.groupBy(*keys, "data_type").agg(
        F.count("*").alias("n_messages"),
        F.count_if("breaks_own_type").alias("n_own"),
        F.count_if("breaks_float").alias("n_float"),
    )
    groups = groups.groupBy(*keys).agg(
        collect_sorted_set("data_type").alias("declared_types"),
        *(F.sum(name).alias(name) for name in ("n_messages", "n_own", "n_float")),
    )
    is_known = is_known_type(F.col("sample_type"))
    n_invalid = F.when(
        is_known, _select_by_sample_type(F.col("n_float"), F.col("n_own"))
    )
    return groups.withColumn(
        "sample_type", _sample_type(F.col("declared_types"))
    ).select(
        *keys,
        "declared_types",
        "sample_type",
        is_known.alias("is_known"),
        "n_messages",
        n_invalid.alias("n_bad_messages"),
    )


def aggregate_channels(
    message_metrics: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate by channel, declared type and the ``by`` columns, including any ``extra`` aggregates."""
    return message_metrics.groupBy(*TALLY_KEYS, *by).agg(*_channel_agg_exprs(), *extra)


def compute_channel_stats(
    message_metrics: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per channel, with the exact median, min and max of its message means.

    Means are first collected per file block to bound group size. The distinct values of the
    ``attributes`` columns are listed for each block, and reader errors are reported in
    ``read_fault``.
    """
    block_aggs = [
        *_channel_agg_exprs(),
        collect_sorted_set("data_type").alias("data_type"),
        F.expr("sort_array(collect_list(message_mean)) AS means"),
        F.min("message_mean").alias("channel_min"),
        max_ignore_nan("message_mean").alias("channel_max"),
    ]
    channel_aggs = {
        name: F.expr(f"{agg_func}({name})")
        for name, (_, agg_func, _) in _FIGURES.items()
    }
    channel_aggs |= {
        "data_type": _sample_type(union_sorted_sets("data_type")),
        "means": F.expr("sort_array(flatten(collect_list(means)))"),
        "channel_min": F.min("channel_min"),
        "channel_max": max_ignore_nan("channel_max"),
    }
    if attributes:
        collect_sql = f"collect_set(struct({', '.join(attributes)}))"
        field_exprs = (
            f"sort_array(array_distinct({collect_sql}.{name})) AS {name}"
            for name in attributes
        )
        block_aggs.append(F.expr(f"struct({', '.join(field_exprs)}) AS attributes"))
        channel_aggs["attributes"] = F.collect_set("attributes")
    if "error_code" in message_metrics.columns:
        block_aggs.append(
            F.expr(
                f"min({_error_struct_sql('error_code', 'error_detail')}) AS read_fault"
            )
        )
        channel_aggs["read_fault"] = F.min("read_fault")

    def merge_blocks(blocks: DataFrame) -> DataFrame:
        agg_exprs = [expr.alias(name) for name, expr in channel_aggs.items()]
        stats = blocks.groupBy(*CHANNEL_KEYS).agg(*agg_exprs)
        return stats.withColumn("channel_median", sorted_median(F.col("means"))).drop(
            "means"
        )

    block_id = F.pmod(row_block_id(), F.lit(MEANS_PER_TASK)).alias("block")
    blocks = materialize(
        message_metrics.groupBy(*CHANNEL_KEYS, block_id).agg(*block_aggs)
    )
    channel_sizes = blocks.groupBy(*CHANNEL_KEYS).agg(F.sum("n_means").alias("length"))
    large_channels = channel_sizes.filter(F.col("length") > MEANS_PER_TASK)
    if large_channels.isEmpty():
        return merge_blocks(blocks)

    # For very large channels, use distributed ranking rather than collecting all means into one task.
    blocks = join_lookup(
        blocks, materialize(large_channels), CHANNEL_KEYS, "left", F.col("block")
    )
    exploded_means = blocks.filter("length IS NOT NULL").selectExpr(
        *CHANNEL_KEYS, "explode(means) AS mean"
    )
    medians = exact_medians(exploded_means, CHANNEL_KEYS, "mean", "ranked")
    stats = merge_blocks(
        blocks.withColumn("means", F.expr("if(length IS NULL, means, NULL)"))
    )
    stats = join_null_safe(stats, medians, CHANNEL_KEYS, "left")
    return stats.withColumn(
        "channel_median", F.coalesce("ranked", "channel_median")
    ).drop("ranked")


def flag_channels(
    aggregates: DataFrame, valid_range: PressureRange = ICP_RANGE
) -> DataFrame:
    """Add ``channel_mean`` to each aggregate row, and ``is_valid`` for whether it is in range."""
    channel_window = Window.partitionBy(*CHANNEL_KEYS)
    total = F.sum("mean_total").over(channel_window).cast("double") + F.sum(
        "mean_rest"
    ).over(channel_window)
    mean = F.try_divide(total, F.sum("n_means").over(channel_window))
    with_mean = aggregates.withColumn("channel_mean", mean)
    return with_mean.withColumn(
        "is_valid", in_range(F.col("channel_mean"), valid_range)
    )


def with_file_span(aggregates: DataFrame) -> DataFrame:
    """Set each row's ``start_time`` and ``end_time`` to those of its whole file, across all labels."""
    file_window = Window.partitionBy("file_path")
    return aggregates.withColumns(
        {
            "start_time": F.min("start_time").over(file_window),
            "end_time": F.max("end_time").over(file_window),
        }
    )


def with_file_error(
    aggregates: DataFrame, required_labels: Sequence[str] = ()
) -> DataFrame:
    """Add ``fault``: the highest-precedence error in each row's file, or null if the file is valid."""
    recording_window = Window.partitionBy(*RECORDING_KEYS)
    file_window = Window.partitionBy("file_path")
    declared = F.array("data_type")
    min_max = F.array_union(
        F.min(declared).over(recording_window), F.max(declared).over(recording_window)
    )
    typed = aggregates.withColumn("sample_type", _sample_type(min_max))

    # Each check evaluates to an error message, or null if it passes.
    invalid_row = _select_by_sample_type(
        F.col("row_breaking_float"), F.col("row_breaking_own_type")
    )
    channel_id = F.col("channel_id")
    checks = {
        "unknown_type": F.when(
            ~is_known_type(F.col("sample_type")),
            F.expr(
                "wave_label || ': samples are declared as ' || nvl(sample_type, 'null')"
            ),
        ),
        "bad_sample": F.concat(
            F.expr("wave_label || ': a sample is no ' || sample_type || ' in row '"),
            invalid_row,
        ),
        "bad_channel_id": F.when(
            channel_number(channel_id).isNull(),
            F.expr(
                "wave_label || ': channel ' || quote(channel_id) || ' is no integer'"
            ),
        ),
    }
    if required_labels:
        present_labels = F.collect_set("wave_label").over(file_window)
        missing_label = F.array_min(
            F.array_except(F.lit(list(required_labels)), present_labels)
        )
        checks["missing_label"] = F.concat(missing_label, F.lit(": no messages"))
    error_exprs = [
        f"nvl2({code}, {_error_struct_sql(repr(code), code)}, NULL)" for code in checks
    ]
    if "read_fault" in aggregates.columns:
        error_exprs.append("read_fault")
    first_error = F.min(F.expr(f"least({', '.join(error_exprs)})")).over(file_window)
    return typed.withColumns(checks).withColumn("fault", first_error).drop(*checks)


def validate_aggregates(
    aggregates: DataFrame, rules: ScanRules = ScanRules()
) -> DataFrame:
    """Add channel validity, file span and file error in a single shuffle of the aggregates."""
    flagged = flag_channels(aggregates.repartition("file_path"), rules.valid_range)
    return with_file_span(
        with_file_error(flagged, rules.labels if rules.require_labels else ())
    )


def filter_valid_files(validated: DataFrame) -> DataFrame:
    """Filter validated aggregates to the labelled recordings in files without errors."""
    return validated.filter("fault IS NULL AND wave_label IS NOT NULL")


def build_file_errors(
    validated: DataFrame, expected_files: DataFrame | None = None
) -> DataFrame:
    """Return one error row per invalid file, and per expected file that has no aggregates."""
    file_rows = validated.selectExpr("file_path", "false AS is_expectation", "fault")
    if expected_files is not None:
        missing_file_error = _error_struct_sql(
            "'missing_file'", "'the file is listed, but has no messages'"
        )
        file_rows = file_rows.union(
            expected_files.selectExpr("file_path", "true", missing_file_error)
        )
    first_error = F.expr("min(struct(is_expectation, fault)).fault AS fault")
    invalid_files = (
        file_rows.groupBy("file_path").agg(first_error).filter("fault IS NOT NULL")
    )
    return invalid_files.select("file_path", "fault.error_code", "fault.error_detail")


def aggregate_valid_files(
    messages: DataFrame,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
    rules: ScanRules = ScanRules(),
) -> DataFrame:
    """Compute validated aggregates for all error-free files in one pass. See :func:`aggregate_channels`."""
    aggregates = aggregate_channels(
        with_message_metrics(messages, rules.labels), by, extra
    )
    return filter_valid_files(validate_aggregates(aggregates, rules))


def counts_as_icp() -> Column:
    """Whether a validated aggregate adds ICP time. A valid channel with a null id passes, but adds none."""
    return F.col("is_valid") & F.col("channel_id").isNotNull()


def sound_messages(messages: DataFrame) -> DataFrame:
    """Return the labelled messages from files without errors."""
    validated = validate_aggregates(aggregate_channels(with_message_metrics(messages)))
    invalid_files = materialize(build_file_errors(validated).select("file_path"))
    return join_lookup(
        messages.filter(has_label()),
        invalid_files,
        ["file_path"],
        "left_anti",
        row_block_id(),
    )


def qualifying_messages(
    messages: DataFrame, rules: ScanRules = ScanRules()
) -> DataFrame:
    """Return all messages from valid pressure channels in error-free files, unchanged."""
    aggregates = aggregate_valid_files(messages, rules=rules).filter(
        is_pressure() & counts_as_icp()
    )
    join_keys = ["file_path", "channel_id"]
    valid_channels = materialize(aggregates.select(*join_keys).distinct())
    return join_lookup(
        messages.filter(is_pressure()),
        valid_channels,
        join_keys,
        "left_semi",
        row_block_id(),
    )
