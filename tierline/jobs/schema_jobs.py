"""Schema drift jobs: conform an incoming batch to the expected input schema, and
append a batch with new columns to a stored table under schema evolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierline.operators import history as hist
from tierline.session import new_work_dir
from tierline.sources.tables import write_table

DRIFT_COLUMNS = "column_name string, kind string"


def conform_batch(spark: SparkSession, batch: DataFrame, expected: StructType, mandatory: Sequence[str]
                  ) -> tuple[DataFrame, DataFrame]:
    """(conformed rows, drift report). The drift report is written beside the rows;
    a missing mandatory column raises before anything is written."""
    rows, drift = hist.conform_schema(batch, expected, mandatory)
    report = spark.createDataFrame(drift, DRIFT_COLUMNS)
    base = new_work_dir(spark, "conformed_batch")
    write_table(report, f"{base}/drift")
    return rows, spark.read.schema(DRIFT_COLUMNS).parquet(f"{base}/drift")


def append_with_evolution(spark: SparkSession, stored_path: str, incoming: DataFrame, allow_new: bool
                          ) -> DataFrame:
    """Append ``incoming`` to the Parquet table at ``stored_path``. Type conflicts,
    and new columns without ``allow_new``, raise before any file is written, so the
    stored rows stay unchanged. Old rows read back with NULL in the new columns."""
    stored = spark.read.parquet(stored_path)
    aligned = hist.evolve_schema(stored.schema, incoming, allow_new)
    write_table(aligned, stored_path, mode="append")
    return spark.read.option("mergeSchema", "true").parquet(stored_path)
