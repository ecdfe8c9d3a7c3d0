"""Tables stored in hash buckets of a key, so that an upsert rewrites only the buckets that
its rows fall into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tierline.sources.tables import path_exists, replace_partitions, write_table

#: Enough for daily loads of up to some hundred gigabytes; a table keeps the number it began with.
BUCKETS = 32


class KeyedTable:
    """A Parquet table with one folder per bucket of ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, key, buckets

    def _bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` fall into."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """The whole table, or the rows of some buckets; other folders are not read."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(StructType([*self.schema.fields, StructField("_bucket", IntegerType())])).parquet(self.path)
        return (stored if buckets is None else stored.filter(F.col("_bucket").isin(buckets))).select(*self.schema.names)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their ``_bucket``, each bucket in one task."""
        return self._placed(rows).repartition("_bucket")

    def update(self, rows: DataFrame) -> None:
        """Make ``rows``, dealt out by :meth:`gathered`, the whole content of the buckets that they
        fall into. They may come from this table: its old files go once all new ones are written."""
        write_table(self._placed(rows), self.path, partition_by=["_bucket"], clustered=True)

    def follow(self, rows: DataFrame, buckets: list[int]) -> None:
        """Make ``rows``, read from another table with the same buckets, the whole content of ``buckets``."""
        replace_partitions(self._placed(rows), self.path, "_bucket", buckets, clustered=True)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names, self._bucket().alias("_bucket"))
