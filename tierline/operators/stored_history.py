"""One stored version history that loads, restores, expiry and time travel share.

``rows`` holds the change rows below one folder per generation and step; ``log`` holds one
small table per step, written after the step's rows. Readers go by the newest step in the
log, so a step that broke off is not seen, and running it again replaces what it left.

Expiry writes the rows that stay as a new generation. Folders of older generations are left
in place for readers that have already planned their scans; nothing reads them afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tierline.operators import history as hist
from tierline.sources.tables import path_exists

LOG_COLUMNS = "operation string, _version bigint, _commit_ts timestamp_ntz, generation int, oldest_version bigint"


class VersionExpired(ValueError):
    """The version lies before those that expiry left complete."""


class StoredHistory:
    """A history table at ``path``, whose rows have the columns of ``schema`` (those of the
    table and ``_version``, ``_commit_ts`` and ``_op``)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], compare: Sequence[str]):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.compare = list(keys), list(compare)

    def log(self) -> DataFrame:
        """One row per version and one per expiry, in order of ``step``."""
        schema = f"{LOG_COLUMNS}, step int"
        if not path_exists(self.spark, f"{self.path}/log"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/log")

    def last(self) -> Row | None:
        """The newest row of the log; a table that was never written has none."""
        return self.log().orderBy(F.desc("step"), F.desc("_version")).first()

    def rows(self) -> DataFrame:
        """All change rows that are part of the table now."""
        last = self.last()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        folders = [StructField("generation", IntegerType()), StructField("step", IntegerType())]
        stored = self.spark.read.schema(StructType([*self.schema.fields, *folders])).parquet(f"{self.path}/rows")
        return stored.filter((F.col("generation") == last["generation"]) & (F.col("step") <= last["step"])).select(*self.schema.names)

    def _write(self, rows: DataFrame, generation: int, versions: DataFrame, operation: str, oldest: int) -> None:
        last = self.last()
        step = last["step"] + 1 if last else 0
        rows.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/rows/generation={generation}/step={step}")
        versions.select(F.lit(operation).alias("operation"), "_version", "_commit_ts", F.lit(generation).alias("generation"),
                        F.lit(oldest).cast("bigint").alias("oldest_version")).coalesce(1).write.mode("overwrite").parquet(
            f"{self.path}/log/step={step}")

    def append(self, changes: DataFrame, versions: DataFrame, operation: str = "WRITE") -> None:
        """Add the change rows of new versions. ``versions`` lists each (_version, _commit_ts),
        also of versions that changed nothing."""
        last = self.last()
        self._write(changes, last["generation"] if last else 0, versions, operation, last["oldest_version"] if last else 1)

    def as_of_version(self, version: int) -> DataFrame:
        """The table at a version; versions that never were or that expiry made incomplete are refused."""
        last = self.last()
        newest = last["_version"] if last else 0
        if not 0 <= version <= newest:
            raise ValueError(f"there is no version {version}; the last one is {newest}")
        if last and version < last["oldest_version"]:
            raise VersionExpired(f"version {version} has expired; the oldest one left is {last['oldest_version']}")
        return hist.as_of_version(self.rows(), self.keys, version)

    def version_at(self, time: dt.datetime) -> int:
        """The last version committed at or before ``time``, or 0."""
        committed = self.log().filter(F.col("_commit_ts") <= F.lit(time).cast("timestamp_ntz")).filter("operation <> 'EXPIRE'")
        return committed.agg(F.max("_version")).first()[0] or 0

    def as_of_time(self, time: dt.datetime) -> DataFrame:
        return self.as_of_version(self.version_at(time))

    def restore(self, version: int, at: dt.datetime) -> DataFrame:
        """Append a version, committed at ``at``, that brings back the state at ``version``;
        return its change rows."""
        now = self.last()["_version"]
        current, target = (self.as_of_version(v).drop(*hist.HISTORY_COLUMNS) for v in (now, version))
        changes = hist.diff_snapshots(hist.with_presence(current), hist.with_presence(target), self.keys, self.compare)
        made = self.spark.range(1).select(F.lit(now + 1).cast("bigint").alias("_version"), F.lit(at).cast("timestamp_ntz").alias("_commit_ts"))
        self.append(changes.withColumns({c: F.lit(v).cast(t) for c, v, t in (
            ("_version", now + 1, "bigint"), ("_commit_ts", at, "timestamp_ntz"))}), made, "RESTORE")
        return self.rows().filter(F.col("_version") == now + 1)

    def expire(self, now: dt.datetime, hours: int = 168) -> DataFrame:
        """Drop the rows that no state from ``hours`` before ``now`` on needs; return what stays.
        Expiring again at the same time drops nothing."""
        last = self.last()
        oldest = max(last["oldest_version"], self.version_at(now - dt.timedelta(hours=hours)))
        kept = hist.expire_history(self.rows(), self.keys, now, hours)
        made = self.spark.range(1).select(F.lit(last["_version"]).alias("_version"), F.lit(now).cast("timestamp_ntz").alias("_commit_ts"))
        self._write(kept, last["generation"] + 1, made, "EXPIRE", oldest)
        return self.rows()
