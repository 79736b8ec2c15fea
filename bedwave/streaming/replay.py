"""Replay stored tables through a streaming job to simulate its output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.sources.storage import Location, scratch_folder
from bedwave.sources.tables import split_unsorted
from bedwave.streaming.jobs import StreamJob, read_parquet_stream


def _create_replay_stream(df: DataFrame, path: str, deliveries: int) -> DataFrame:
    """Hash-partition the rows into staged deliveries and stream from their landing directory."""
    delivery_id = F.pmod(F.xxhash64(*df.columns), F.lit(deliveries))
    writer = df.withColumn("delivery", delivery_id).write.partitionBy("delivery")
    with split_unsorted(df.sparkSession, deliveries):
        writer.parquet(f"{path}/waiting")
    Location(df.sparkSession, f"{path}/landed").make_folder()
    return read_parquet_stream(df.sparkSession, dict(df.dtypes), f"{path}/landed")


def replay(job: StreamJob, *tables: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay the tables through a new job, one input stream per table, and return its result.

    The rows land as files in several deliveries, in no particular order. The job runs to completion
    once per delivery, as it would under a scheduler.
    """
    with scratch_folder(job.spark, "replay") as scratch_dir:
        paths = [f"{scratch_dir}/{i}" for i in range(len(tables))]
        streams = [
            _create_replay_stream(df, path, deliveries)
            for df, path in zip(tables, paths)
        ]
        for delivery_id in range(deliveries):
            for path in paths:
                staging_dir = Location(
                    job.spark, f"{path}/waiting/delivery={delivery_id}"
                )
                if staging_dir.exists():
                    staging_dir.move_to(
                        Location(job.spark, f"{path}/landed/{delivery_id}")
                    )
            job.start(*streams).awaitTermination()
    return job.result()
