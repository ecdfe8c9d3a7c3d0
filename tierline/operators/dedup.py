"""Deduplication: keep one row per key.

``latest_per_key`` is a top-1-per-group window. Spark plans it as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map task
forwards at most one row per key: a key holding a third of all rows still sends
only one row per map task through the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(df: DataFrame, order_by: str = "ModifiedDate", then: Sequence[str] = ("loaddate",),
                  tie_break: Sequence[str] | None = None) -> list[Column]:
    """Newest first: greatest ``order_by``, then greatest ``then`` columns, then the
    row that is largest by its columns in table order. NULLs count as smallest."""
    cols = [order_by, *then]
    rest = [c for c in df.columns if c not in cols] if tie_break is None else list(tie_break)
    return [F.col(c).desc_nulls_last() for c in [*cols, *rest]]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str = "ModifiedDate",
                   then: Sequence[str] = ("loaddate",), tie_break: Sequence[str] | None = None) -> DataFrame:
    """Keep the newest row per key (NULL keys form one group; NULL times lose)."""
    present_then = [c for c in then if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*version_order(df, order_by, present_then, tie_break))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep any one row per key."""
    return df.dropDuplicates(list(keys))


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    return df.distinct()
