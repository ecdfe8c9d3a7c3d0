"""Reading source tables, and writing and registering Silver and Gold tables.

Reads always go through a declared schema so that column pruning and filter
pushdown reach the Parquet scan, and a drifted file fails loudly instead of
being silently re-typed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tierline.sources.schemas import SOURCE_DDL


def source_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One raw source table as delivered, with its declared schema."""
    reader = spark.read
    schema = SOURCE_DDL.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source_path(folder, table))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder or file is there, in any store that Spark can read."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored Silver or Gold table."""
    return spark.read.parquet(path)


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Deal rows out by the partition columns before a partitioned write, so that few
    tasks write to each folder.

    The rebalance hint leaves the number of tasks to adaptive execution: it splits a
    value that holds many rows (or all of them) and merges small ones.
    """
    # The writer needs rows grouped by partition value within each task; sorting
    # here, right after the shuffle, keeps that sort out of the upstream stages.
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None,
                max_records_per_file: int | None = None, clustered: bool = False) -> str:
    """Write ``df`` as Parquet. With ``partition_by`` and the session's dynamic
    partition-overwrite mode, an overwrite replaces only the partitions present in ``df``;
    ``clustered`` says that few tasks hold rows of each partition already."""
    if partition_by and not clustered:
        df = cluster_for_write(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return path


def partition_folder(path: str, **values) -> str:
    """Where a partitioned table at ``path`` keeps the rows with these column values."""
    return "/".join([path.rstrip("/"), *(f"{column}={quote(str(value), safe='')}" for column, value in values.items())])


def replace_partitions(df: DataFrame, path: str, column: str, values: Iterable, clustered: bool = False, **below) -> None:
    """Make ``df`` the rows of the partitions ``values`` of ``column``, and leave all others as
    they are. Values that ``df`` has no rows for end up without rows, where a dynamic overwrite
    alone would keep their old ones. ``below`` gives further partition columns that have one value.
    """
    write_table(df, path, partition_by=[column, *below], clustered=clustered)
    present = {row[0] for row in df.select(column).distinct().collect()}
    for value in set(values) - present:
        folder = partition_folder(path, **{column: value}, **below)
        if path_exists(df.sparkSession, folder):
            df.drop(column, *below).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def register_table(spark: SparkSession, name: str, path: str, database: str | None = None) -> str:
    """Make a stored table queryable from SQL under ``database.name``; repeatable.

    Re-registering the same name points it at the new location, so a job that
    writes a fresh folder per run can swap the table atomically for readers.
    """
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(qualified):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        # A metastore tracks partitions; other catalogs list the folder on read.
        spark.sql(f"MSCK REPAIR TABLE {qualified}")
    spark.catalog.refreshTable(qualified)
    return qualified
