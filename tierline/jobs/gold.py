"""Gold jobs: the driver, customer, hourly and zone marts and their companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.context import RunContext
from tierline.jobs.common import Inputs, persist_table
from tierline.plans import marts


def gold_driver_performance(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    mart = marts.driver_performance(inp.silver_trips, inp.silver_drivers, inp.ctx)
    return persist_table(spark, mart, "driver_performance", "gold")


def driver_daily_stats(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return marts.driver_daily(inp.silver_trips)


def customer_preferred_payment(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return marts.preferred_payment(marts.payment_usage(inp.silver_trips, inp.silver_payments))


def gold_customer_behavior(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    mart = marts.customer_behavior(inp.silver_trips, inp.silver_customers, inp.silver_payments, inp.ctx)
    return persist_table(spark, mart, "customer_behavior", "gold")


def gold_hourly_peaks(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return persist_table(spark, marts.peak_hours(inp.silver_trips, inp.silver_drivers), "hourly_peaks", "gold")


def gold_peak_zones(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return persist_table(spark, marts.peak_zones(inp.silver_trips, inp.silver_locations), "peak_zones", "gold")


def surge_multiplier_flags(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return marts.surge_multiplier(inp.silver_trips)
