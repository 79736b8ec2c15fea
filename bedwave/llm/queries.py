"""Queries that run each corpus operator with production settings on a data directory's tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html), each stored as NAME.parquet.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.llm.decontamination import mark_contamination
from bedwave.llm.duplicates import near_duplicate_groups
from bedwave.llm.extraction import extract_main_text
from bedwave.llm.language_model import fit_masked_model, score_pseudo_likelihood
from bedwave.llm.mixing import plan_mix
from bedwave.llm.neighbours import nearest_neighbours
from bedwave.llm.quality import fit_quality, score_quality
from bedwave.llm.surrogates import replace_personal_data
from bedwave.llm.token_counts import count_tokens, read_vocabulary
from bedwave.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from bedwave.sources.storage import literal_path
from bedwave.sources.tables import table_path

SURROGATE_KEY_SETTING = "spark.bedwave.surrogates.secret"

# Insecure: anyone with this file can check a guessed value against surrogates made with this key.
_DEMO_KEY = "bedwave trial key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def _in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, detail_col: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, detail_col
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(5, 0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out one fifth."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. Override the default for any corpus you will share."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Plan a 1.5x mix with source weights cycling 5, 2, 1 and at most two copies per document."""
    return plan_mix(docs, {"source": (5, 2, 1)}, volume=1.5, max_copies=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and extract its offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return _select_predictions(scored, _is_toxicity_holdout(), "offending")


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus, and score every document with it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_pseudo_likelihood(docs, fit_masked_model(docs)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, "ridge_score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and mark the first in each group as kept.

    Documents match if their five-word shingle sets have a Jaccard similarity of at least 75%.
    """
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using the 32,000-token BPE vocabulary in ``TOKENIZER_DIR``."""
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(
        os.path.join(model_dir, "piece_bpe_32k.model"), merges=True
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = plan_source_mix(read_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "source_target AS target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark passages."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in every document with surrogate values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymised = replace_personal_data(docs, get_surrogate_key(spark))
    return pseudonymised.withColumn("n_replaced", F.size("surrogates").cast("bigint"))
