"""Shared plumbing of the jobs: raw inputs of one source folder, the Silver plans
built from them, and persisting a result as a registered table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierline.context import RunContext, default_context
from tierline.plans import silver, star
from tierline.session import apply_job_conf, new_work_dir, work_root
from tierline.sources.tables import read_source, register_table, write_table


class Inputs:
    """Lazily built raw and Silver DataFrames over one folder of source tables.

    Nothing is computed here: each property is a logical plan, and a job that uses
    several of them lets Catalyst prune the columns and share nothing it does not need.
    """

    def __init__(self, spark: SparkSession, folder: str, ctx: RunContext | None = None):
        apply_job_conf(spark)
        work_root(spark)
        self.spark = spark
        self.folder = folder
        self.ctx = ctx or default_context()

    def raw(self, table: str) -> DataFrame:
        return read_source(self.spark, self.folder, table)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return silver.cleanse_locations(self.raw("locations"), self.ctx)

    @cached_property
    def silver_drivers(self) -> DataFrame:
        return silver.cleanse_drivers(self.raw("drivers"), self.ctx)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.cleanse_customers(self.raw("customers"), self.ctx)

    @cached_property
    def silver_trips(self) -> DataFrame:
        return silver.cleanse_trips(self.raw("trips"), self.ctx)

    @cached_property
    def silver_payments(self) -> DataFrame:
        return silver.cleanse_payments(self.raw("payments"), self.ctx)

    @cached_property
    def fact_trips(self) -> DataFrame:
        return star.fact_trips(self.silver_trips)

    @cached_property
    def dim_driver(self) -> DataFrame:
        return star.dim_driver(self.silver_drivers)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.silver_customers)

    @cached_property
    def dim_location(self) -> DataFrame:
        return star.dim_location(self.silver_locations)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.silver_trips, self.raw("holidays"))

    @cached_property
    def fact_with_city(self) -> DataFrame:
        return star.with_pickup_city(self.fact_trips, self.dim_location)


def persist_table(spark: SparkSession, df: DataFrame, name: str, database: str,
                  partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to a fresh folder, register it as ``database.name`` and return
    the stored rows with the original column order and types."""
    path = new_work_dir(spark, f"{database}_{name}")
    schema = df.schema
    write_table(df, path, mode=mode, partition_by=partition_by)
    register_table(spark, name, path, database)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def persist_at(spark: SparkSession, df: DataFrame, path: str,
               partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> DataFrame:
    schema = df.schema
    write_table(df, path, mode=mode, partition_by=partition_by)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
