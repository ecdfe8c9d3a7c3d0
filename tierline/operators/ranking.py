"""Exact ranks and quantiles without gathering a group into one task.

Rows are counted per distinct value (combined before the shuffle), and the counts are
range-partitioned by value. The rows before a value are then those of all earlier ranges
plus those before it in its own range. Equal values share one count, so a value that many
rows hold weighs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import stored


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``, where NULL equals NULL."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(renamed, same, "left").drop(*[f"_right_{k}" for k in keys])


def value_positions(df: DataFrame, value: str, within: Sequence[str] = ()) -> DataFrame:
    """Each distinct ``value`` per ``within`` group with ``_count``, its rows, and ``_before``,
    the group's rows with a greater value (NULL counts as the smallest)."""
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    descending = F.col(value).desc_nulls_last()
    counts = stored(df.groupBy(*within, value).agg(F.count(F.lit(1)).alias("_count"))
                    .repartitionByRange(ranges, *within, descending)
                    .withColumn("_range", F.spark_partition_id()), "value_counts")

    def before(count: str, window) -> Column:
        return F.coalesce(F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = counts.groupBy(*within, "_range").agg(F.sum("_count").alias("_total")).select(
        *within, "_range", before("_total", Window.partitionBy(*within).orderBy("_range")).alias("_earlier"))
    placed = counts.withColumn("_inside", before("_count", Window.partitionBy(*within, "_range").orderBy(descending)))
    return _match(placed, totals, [*within, "_range"]).select(
        *within, value, "_count", (F.col("_earlier") + F.col("_inside")).alias("_before"))


def with_ranks(df: DataFrame, value: str, ranks: Mapping[str, Sequence[str]]) -> DataFrame:
    """``df`` with one column per entry of ``ranks``: the row's ``rank()`` by ``value``,
    descending with NULLs last, within the entry's group columns (none: among all rows)."""
    rows = ranked = stored(df, "unranked_rows")
    for out, within in ranks.items():
        places = value_positions(rows, value, within).select(
            *within, value, (F.col("_before") + 1).cast("int").alias(out))
        ranked = _match(ranked, places, [*within, value])
    return ranked


def exact_quantile(df: DataFrame, value: str, share: float, out: str) -> DataFrame:
    """One row with the ``share`` quantile of the non-NULL values, interpolated linearly
    between neighbours; NULL where there are none."""
    places = value_positions(df.select(F.col(value).cast("double").alias("_value")).filter("_value IS NOT NULL"), "_value")
    last = places.agg((F.sum("_count") - 1).alias("_last"))
    position = F.col("_last") * F.lit(share)

    def value_at(index: Column) -> Column:
        from_top = F.col("_last") - index
        return F.max(F.when((F.col("_before") <= from_top) & (from_top < F.col("_before") + F.col("_count")), F.col("_value")))

    ends = places.crossJoin(F.broadcast(last)).agg(
        value_at(F.floor(position)).alias("_low"), value_at(F.ceil(position)).alias("_high"),
        F.max(F.ceil(position) - position).alias("_to_high"), F.max(position - F.floor(position)).alias("_from_low"))
    return ends.select(F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        F.col("_to_high") * F.col("_low") + F.col("_from_low") * F.col("_high")).alias(out))
