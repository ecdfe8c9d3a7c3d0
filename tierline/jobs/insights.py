"""Insight jobs: service quality, driver hours, surge revenue, demand, churn and load reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.context import RunContext
from tierline.jobs.common import Inputs
from tierline.plans import insights
from tierline.plans.silver import driver_periods


def dim_driver_history(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return driver_periods(Inputs(spark, folder, ctx).raw("drivers"))


def driver_rating_hotspots(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return insights.rating_hotspots(inp.silver_trips, driver_periods(inp.raw("drivers")), inp.silver_locations)


def driver_rating_trend(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return insights.rating_trend(Inputs(spark, folder, ctx).silver_trips)


def payment_settlement_lag(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return insights.settlement_lag(inp.raw("payments"), inp.silver_trips)


def zone_pair_surge_revenue(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return insights.surge_revenue(inp.silver_trips, inp.silver_locations)


def driver_shift_utilization(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                             break_hours: float = 4) -> DataFrame:
    return insights.driver_shifts(Inputs(spark, folder, ctx).silver_trips, break_hours)


def zone_demand_forecast(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """The demand table is small and read several times, so it is computed once."""
    inp = Inputs(spark, folder, ctx)
    return insights.demand_forecast(insights.hourly_demand(inp.silver_trips, inp.silver_locations).checkpoint())


def high_value_churn_watch(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                           factor: float = 2) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return insights.churn_watch(inp.silver_trips, inp.silver_customers, factor)


def load_reliability_by_month(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return insights.load_reliability(Inputs(spark, folder, ctx).raw("load_audit"))
