"""Pseudonymisation of personal data (PII) using only DataFrame operations.

Each entity maps to one surrogate across the corpus, which preserves referential integrity. A
surrogate that collides with another surrogate or a real value is regenerated, so distinct entities
remain distinct. Assigning surrogates shuffles only the mentions.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedwave.distributed.joins import join_lookup, hash_salt
from bedwave.llm.entities import (
    GIVEN_NAMES,
    NamePools,
    canonicalize_mention,
    find_mentions,
    mention_pattern,
    extract_name_words,
)
from bedwave.llm.frames import wrap_rows, unwrap_rows
from bedwave.llm.surrogate_forms import (
    build_surrogate_steps,
    given_name_surrogates,
    format_like_mention,
)
from bedwave.sources.storage import materialize

_MAX_ATTEMPTS = 64


def assign_surrogates(
    entities: DataFrame, key: str, name_pools: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a ``surrogate`` that is unique within its kind.

    Given names are permuted within their script and gender. All other surrogates also differ from
    every real value of their kind. When candidates collide, the entity with the smallest value
    keeps the surrogate and the others are retried.
    """
    entities = materialize(entities.select("kind", "value").distinct())
    name_map = given_name_surrogates(name_pools, key)
    name_lookup = F.map_from_arrays(
        F.lit(list(name_map)), F.lit(list(name_map.values()))
    )
    is_given_name = F.col("kind") == "given_name"
    assigned = [
        entities.filter(is_given_name).withColumn(
            "surrogate", name_lookup[F.col("value")]
        )
    ]
    pending = entities.filter(~is_given_name)
    reserved = pending.select("kind", F.col("value").alias("surrogate"))
    for attempt in range(_MAX_ATTEMPTS):
        candidates = reduce(
            lambda df, step: df.withColumns(step),
            build_surrogate_steps(key, attempt),
            pending,
        )
        with_reserved = candidates.select("kind", "surrogate", "value").unionByName(
            reserved, True
        )
        is_available = (F.count("*") == F.count("value")) & ~F.initcap(
            "surrogate"
        ).isin(list(name_map))
        by_surrogate = with_reserved.groupBy("kind", "surrogate").agg(
            F.collect_list("value").alias("value"),
            F.when(is_available, F.min("value")).alias("winner"),
        )
        results = materialize(by_surrogate.withColumn("value", F.explode("value")))
        is_assigned = F.col("value").eqNullSafe(F.col("winner"))
        assigned.append(
            results.filter(is_assigned).select("kind", "value", "surrogate")
        )
        reserved = reserved.union(assigned[-1].drop("value"))
        pending = results.filter(~is_assigned).select("kind", "value")
        if not pending.count():
            return reduce(DataFrame.union, assigned)
    raise ValueError(f"no free surrogates are left for kind {pending.first()['kind']}")


def _replace_mentions(docs: DataFrame, key: str, name_pools: NamePools) -> DataFrame:
    text = F.col("text")
    doc_keys = ["doc_id", "text_hash"]
    wrapped = wrap_rows(
        docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64(text.cast("string"))
    )
    source_text = F.col("row.text").cast("string")
    pattern = mention_pattern(F.col("names"))
    texts = wrapped.select(*doc_keys, source_text.alias("text"))
    exploded = F.posexplode(find_mentions(text, pattern, name_pools)).alias(
        "place", "found"
    )
    matches = texts.withColumn("names", extract_name_words(text, name_pools)).select(
        *doc_keys, "names", exploded
    )
    mention, kind = F.col("mention"), F.col("kind")
    # A document's names are needed again to split its text, so keep them on its first mention only.
    doc_names = F.when(F.col("place") == 0, F.col("names")).alias("names")
    mentions = matches.select(*doc_keys, "place", doc_names, "found.*")
    mentions = materialize(
        mentions.withColumn("value", canonicalize_mention(kind, mention))
    )

    surrogates = assign_surrogates(mentions, key, name_pools)
    salt = hash_salt("doc_id", "place")
    replacements = join_lookup(mentions, surrogates, ["kind", "value"], "inner", salt)
    formatted = format_like_mention(mention, kind, F.col("surrogate")).alias(
        "surrogate"
    )
    edits = replacements.groupBy(*doc_keys).agg(
        F.max("names").alias("names"),
        F.sort_array(F.collect_list(F.struct("place", kind, formatted))).alias("edits"),
    )
    wrapped = join_lookup(wrapped, materialize(edits), doc_keys, "left", F.lit(0))
    segments = F.zip_with(
        F.split(source_text, pattern),
        "edits.surrogate",
        lambda segment, surrogate: F.concat_ws("", segment, surrogate),
    )
    edited_text = F.when(F.col("edits").isNull(), source_text).otherwise(
        F.array_join(segments, "")
    )
    return wrapped.withColumn("text", edited_text)


def replace_personal_data(
    docs: DataFrame, key: str, name_pools: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Replace PII throughout ``text`` and list the ``surrogates`` used, in order, with their kinds.

    Supported kinds are personal names, e-mail and IP addresses, phone, card, bank account and
    social security numbers, access keys and secrets. Surrogates preserve the mention's format,
    script, case and gender, and whether a card passes the Luhn check. Output is deterministic for a
    given corpus and ``key``. The key appears in query plans, so treat logged plans as secrets.

    Texts without mentions, including null and empty ones, are unchanged. Duplicate rows and rows
    with a null ``doc_id`` are processed normally, and empty input produces empty output. Other
    columns are preserved, except that an existing ``surrogates`` column is overwritten.
    """
    surrogates = F.transform("edits", lambda edit: edit.dropFields("place"))
    replaced = _replace_mentions(docs, key, name_pools)
    return unwrap_rows(
        replaced, text=F.col("text"), surrogates=F.coalesce(surrogates, F.array())
    )
