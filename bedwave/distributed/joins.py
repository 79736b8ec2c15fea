"""Skew-tolerant joins to lookup tables that have few rows per key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024

DIGEST_BYTES = 16

_SALTS = 256


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping one copy of each join key column."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


def hash_salt(*columns: str) -> Column:
    """Return a deterministic salt computed by hashing the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SALTS))


def measured_bytes(df: DataFrame) -> int:
    """Return the size of the rows as JSON, a conservative estimate of their size in memory."""
    return df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def can_broadcast(n_bytes: int) -> bool:
    """Check whether a measured table size is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def join_digests(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join against broadcast 128-bit key digests. Callers must check their size."""
    hash_inputs = [
        part for key in keys for part in (F.isnull(key), F.col(key).cast("string"))
    ]
    hashes = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2)
    }
    digests_df = lookup_df.select(
        *(hash_col.alias(name) for name, hash_col in hashes.items())
    )
    conditions = [hash_col == F.col(name) for name, hash_col in hashes.items()]
    return df.join(F.broadcast(digests_df), conditions, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, salt: Column
) -> DataFrame:
    """Join to a lookup table without shuffling all rows of a key to one task.

    The lookup table is measured first, so materialize it if it is expensive to compute. A small
    table is broadcast to avoid a shuffle. Semi and anti joins need only digests of the keys, and
    millions of those still fit in a broadcast. Otherwise the join is salted: lookup rows are
    replicated only for the ``salt`` values that occur with their key, then joined on key and salt.
    Key comparison is null-safe.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        salt: a deterministic expression over ``df`` that splits the rows of one key.
    """
    if can_broadcast(measured_bytes(lookup_df)):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    if how in ("left_semi", "left_anti") and can_broadcast(
        lookup_df.count() * DIGEST_BYTES
    ):
        return join_digests(df, lookup_df, keys, how)
    df = df.withColumn("spread", salt)
    salted_lookup_df = join_null_safe(
        df.select(*keys, "spread").distinct(), lookup_df, keys, "inner"
    )
    return join_null_safe(
        df, salted_lookup_df.hint("merge"), [*keys, "spread"], how
    ).drop("spread")
