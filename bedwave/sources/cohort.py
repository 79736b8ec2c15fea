"""Reader for a study cohort's encounter IDs."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedwave.sources.storage import literal_path


def is_json_list(cohort: str) -> bool:
    """Return whether ``cohort`` is an inline JSON list rather than a table path."""
    return cohort.lstrip().startswith("[")


def read_cohort(spark: SparkSession, cohort: str) -> DataFrame:
    """Read a cohort's ``csn`` column from a JSON list or a Parquet table path.

    IDs may be strings or integers; integers are cast to decimal strings.
    """
    if not is_json_list(cohort):
        return spark.read.parquet(literal_path(cohort)).select(
            F.col("csn").cast("string")
        )
    for encounter_id in json.loads(cohort):
        if encounter_id is not None and type(encounter_id) not in (str, int):
            raise ValueError(f"{encounter_id!r} is not an encounter id")
    ids = F.from_json(F.lit(cohort), "array<string>")
    return spark.range(1).select(F.explode(ids).alias("csn"))
