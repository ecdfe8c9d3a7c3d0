"""Report dataset jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.context import RunContext
from tierline.jobs.common import Inputs
from tierline.plans import marts, reports, star


def revenue_trend(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return reports.revenue_trend(inp.fact_trips, inp.dim_date)


def zone_revenue_map(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return reports.zone_revenue_map(inp.fact_trips, inp.dim_location)


def _driver_summary(inp: Inputs) -> DataFrame:
    return marts.driver_summary(inp.silver_trips, inp.silver_drivers)


def _customer_mart(inp: Inputs) -> DataFrame:
    return marts.customer_behavior(inp.silver_trips, inp.silver_customers, inp.silver_payments, inp.ctx)


def top_drivers(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.top_drivers(_driver_summary(Inputs(spark, folder, ctx)))


def rating_outliers(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.rating_outliers(_driver_summary(Inputs(spark, folder, ctx)))


def clv_distribution(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.clv_distribution(_customer_mart(Inputs(spark, folder, ctx)))


def ride_frequency_histogram(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.frequency_histogram(_customer_mart(Inputs(spark, folder, ctx)))


def revenue_heatmap(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.revenue_heatmap(spark, Inputs(spark, folder, ctx).fact_trips)


def rating_breakdown(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return reports.rating_breakdown(inp.fact_trips, inp.dim_driver)


def supply_demand(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return reports.supply_demand(inp.fact_with_city, inp.dim_driver)


def driver_monthly_scorecard(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.driver_monthly_scorecard(Inputs(spark, folder, ctx).fact_trips)


def customer_monthly_cohorts(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.customer_monthly_cohorts(Inputs(spark, folder, ctx).fact_trips)


def zone_flow_matrix(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return reports.zone_flow_matrix(inp.silver_trips, inp.silver_locations)


def payment_reconciliation(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return reports.payment_reconciliation(inp.silver_trips, inp.silver_payments)


def approx_distinct_riders_by_zone_day(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return reports.approx_distinct_riders(Inputs(spark, folder, ctx).silver_trips)


def fare_quantiles_by_city(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    loc = star.dim_location(inp.silver_locations)
    trips = inp.silver_trips.withColumnRenamed("PickupLocationID", "PickupLocationKey")
    return reports.fare_quantiles(star.with_pickup_city(trips, loc))
