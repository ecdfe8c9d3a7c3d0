"""JDBC sources and sinks for operational databases.

A plain read is one query on one connection; ``jdbc_range_scan`` splits it into
key ranges read in parallel (the bounds shape the ranges but never filter rows).
Filters placed on the returned DataFrame are pushed into each range's query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def jdbc_range_scan(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int, n: int,
                    properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi, numPartitions=n,
                           properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    df.write.jdbc(url, table, mode="append", properties=properties or {})
