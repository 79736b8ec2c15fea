"""Shared DataFrame helpers for running the text operators on Spark."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bedwave.llm.arrays import to_list_array, from_list_array
from bedwave.llm.words import CHUNK_BYTES, chunk_texts
from bedwave.schemas import Schema, to_ddl
from bedwave.sources.storage import materialize

# Broadcast an id list only if it has been counted and has at most this many rows.
BROADCAST_IDS = 4_000_000

_SLICE_VALUES = 8192
_TASKS_PER_SUM = 512

Batches = Iterator[pa.RecordBatch]


def with_text_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: Schema,
    text: str = "text",
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to chunks of whole texts and add its output columns, without a shuffle.

    Only the text column is sent to Python. Existing columns are preserved unless an output column
    has the same name.
    """
    return_type = StructType.fromDDL(to_ddl(schema))
    fields = list(to_arrow_type(return_type))

    def compute_chunk(texts: pa.Array) -> pa.StructArray:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(compute(texts), fields)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    @F.arrow_udf(return_type)
    def compute_udf(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, portion_bytes)
        return pa.concat_arrays([compute_chunk(texts[chunk]) for chunk in chunks])

    temp_col = "_" * (1 + max(map(len, df.columns)))
    # Wrapping the UDF in explode stops Spark from re-evaluating it for a filter on its result.
    df = df.withColumn(
        temp_col, F.explode(F.array(compute_udf(F.col(text).cast("string"))))
    )
    return df.withColumns({name: F.col(temp_col)[name] for name in schema}).drop(
        temp_col
    )


def chunk_batches(batches: Batches) -> Batches:
    """Split a partition's record batches into chunks with a bounded amount of ``text``."""
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct and add helper columns without name collisions."""
    helper_cols = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *helper_cols)


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Undo :func:`wrap_rows`, adding the given columns or replacing those of the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def sum_partition_vectors(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Compute one vector per partition and sum them element-wise. Lengths must be equal.

    Vector slices are aggregated on the executors in two stages, and only the total is collected.
    """
    schema = "slice int, task int, values array<double>"

    def compute_slices(batches: Batches) -> Batches:
        vector = partition_fn(batches).astype(np.float64)
        offsets = np.append(np.arange(0, len(vector), _SLICE_VALUES), len(vector))
        slice_ids = np.arange(len(offsets) - 1, dtype=np.int32)
        partition_ids = np.full_like(slice_ids, TaskContext.get().partitionId())
        yield pa.record_batch(
            {
                "slice": slice_ids,
                "task": partition_ids,
                "values": to_list_array(vector, offsets),
            }
        )

    def sum_slices(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by("task")
        total = (
            from_list_array(slices["values"])[0].reshape(len(slices), -1).sum(axis=0)
        )
        return slices.select(["slice", "task"])[:1].append_column(
            "values", pa.array([total])
        )

    slices_df = df.mapInArrow(compute_slices, schema).withColumn(
        "team", F.expr(f"task div {_TASKS_PER_SUM}")
    )
    subtotals_df = slices_df.groupBy("slice", "team").applyInArrow(sum_slices, schema)
    totals = subtotals_df.groupBy("slice").applyInArrow(sum_slices, schema).toArrow()
    return (
        from_list_array(totals.sort_by("slice")["values"])[0]
        if len(totals)
        else partition_fn(iter(()))
    )


def bounded_sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample up to ``size`` rows with the lowest key hashes, independent of partitioning."""
    scaled_hash = F.xxhash64(F.lit("sample"), key) / 2.0**64 + 0.5
    # Pre-filter so that each task does not send its full local top-k to the final sort.
    is_candidate = scaled_hash <= (2 * size + 100) / max(df.count(), 1)
    return df.where(is_candidate).orderBy(scaled_hash).limit(size)


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join on ``doc_id``.

    Small id lists are broadcast to avoid shuffling the text.
    """
    ids = materialize(ids.select("doc_id"))
    lookup_df = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return unwrap_rows(
        wrap_rows(docs, doc_id=F.col("doc_id")).join(lookup_df, "doc_id", how)
    )


def deduplicate_labels(labels: DataFrame, label: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping nulls and resolving conflicts to 1."""
    binary_labels = labels.select(
        "doc_id", (F.col(label).cast("int") > 0).cast("int").alias("label")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
