"""Star schema and KPI measure jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.context import RunContext
from tierline.jobs.common import Inputs, persist_table
from tierline.plans import measures, star


def fact_trips(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """The trip fact, stored in one folder per month of DateKey."""
    inp = Inputs(spark, folder, ctx)
    stored = persist_table(spark, star.fact_month(inp.fact_trips), "fact_trips", "gold", partition_by=["DateMonth"])
    return stored.select(*star.FACT_COLUMNS)


def dim_driver(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return Inputs(spark, folder, ctx).dim_driver


def dim_customer(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return Inputs(spark, folder, ctx).dim_customer


def dim_date(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return Inputs(spark, folder, ctx).dim_date


def dim_location(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return Inputs(spark, folder, ctx).dim_location


def trips_star_join(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return star.star_join(inp.fact_trips, inp.dim_driver, inp.dim_customer, inp.dim_date, inp.dim_location)


def kpi_summary(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return measures.kpi_summary(Inputs(spark, folder, ctx).fact_trips)


def kpi_by_city_month(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return measures.kpi_summary(measures.with_month(inp.fact_with_city), ["pickup_city", "month"])


def revenue_per_day_measure(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return measures.revenue_per_day(Inputs(spark, folder, ctx).fact_trips)


def revenue_month_to_date(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return measures.revenue_mtd(inp.fact_trips, inp.dim_date)


def revenue_year_over_year(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return measures.revenue_yoy(Inputs(spark, folder, ctx).fact_trips)


def customer_lifetime_value(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return measures.customer_lifetime_value(Inputs(spark, folder, ctx).fact_trips)


def driver_utilization_by_day(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    out = measures.driver_utilization(inp.fact_trips, inp.dim_driver, ["DateKey"])
    return out.select("DateKey", "working_drivers", "active_drivers", "utilization")


def peak_hour_labels(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return measures.peak_hour_labels(Inputs(spark, folder, ctx).fact_with_city)


def cancellation_rate_by_city(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return measures.cancellation_rate(measures.with_month(inp.fact_with_city), ["pickup_city", "month"])
