"""Build a training mix from raw documents using the ``bedwave.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. Stages pass extra columns and null values through unchanged, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.llm.decontamination import drop_contaminated
from bedwave.llm.duplicates import drop_near_duplicates
from bedwave.llm.frames import wrap_rows, unwrap_rows
from bedwave.llm.mixing import explode_copies
from bedwave.llm.queries import (
    plan_source_mix,
    read_table,
    get_surrogate_key,
    train_toxicity_model,
)
from bedwave.llm.surrogates import replace_personal_data
from bedwave.llm.toxicity import drop_toxic
from bedwave.session import build_session
from bedwave.sources.storage import resolve_output_path
from bedwave.sources.tables import write_table


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    Workers and buffers retain the memory allocated for their largest batch across stages.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "4m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more. Null and empty texts are kept."""
    _limit_arrow_batch_size(spark)
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID. Null and empty texts are kept."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Empty ones are kept."""
    _limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. No rows are dropped."""
    texts = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    pseudonymised = replace_personal_data(texts, get_surrogate_key(spark))
    return unwrap_rows(
        pseudonymised, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per ``copy`` of each document in the mix. Texts with no words are dropped."""
    _limit_arrow_batch_size(spark)
    return explode_copies(plan_source_mix(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", pseudonymise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is written as Parquet under the stage name and read back for the next stage.
    Output goes to ``out_dir`` if given, otherwise to new directories in ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), resolve_output_path(spark, out_dir, name)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a training mix from raw documents."
    )
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "out", help="where each stage's result goes; the mix is OUT/mixing"
    )
    args = parser.parse_args()
    print(f"{run(build_session(), args.data, args.out).count()} documents in the mix")
