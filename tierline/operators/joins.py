"""Join helpers: size-checked broadcast and a salted equi-join for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a side that is broadcast on request.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (an upper bound for file scans)."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size) if isinstance(size, int) else int(size.toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is within ``limit_bytes``;
    otherwise leave the choice (sort-merge or shuffled hash join) to the planner."""
    size = estimated_size_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df


def salted_join(fact: DataFrame, dim: DataFrame, key: str, salts: int = 16, how: str = "inner",
                hot_keys: Sequence | None = None) -> DataFrame:
    """Equi-join on ``key`` that spreads each hot key of ``fact`` over ``salts`` tasks.

    Fact rows get a salt from a hash of all their columns, so the assignment is
    deterministic and a retried task recomputes the same salts; the dimension is
    replicated once per salt. With ``hot_keys`` only those keys are salted and the
    rest of the dimension is not replicated. The result equals the plain equi-join
    as a multiset.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    salt_range = F.sequence(F.lit(0), F.lit(salts - 1))
    row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))
    if hot_keys is None:
        f = fact.withColumn("_salt", row_salt)
        d = dim.withColumn("_salt", F.explode(salt_range))
    else:
        is_hot = F.col(key).isin(list(hot_keys))
        f = fact.withColumn("_salt", F.when(is_hot, row_salt).otherwise(F.lit(0)))
        d = dim.withColumn("_salt", F.explode(F.when(is_hot, salt_range).otherwise(F.array(F.lit(0)))))
    return f.join(d, [key, "_salt"], how).drop("_salt")
