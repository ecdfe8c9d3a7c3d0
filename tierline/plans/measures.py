"""KPI measures over the trip fact, as aggregations with grouping columns ``by``
in place of a BI filter context. All revenue measures use completed trips; a zero
or missing denominator gives NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import ratio
from tierline.operators.joins import broadcast_if_small
from tierline.plans.star import date_of_key

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"


def is_completed() -> Column:
    return F.col("TripStatus") == COMPLETED


def completed_revenue() -> Column:
    """Sum of TotalAmount over completed trips, 0.00 when there are none."""
    return F.coalesce(F.sum(F.when(is_completed(), F.col("TotalAmount"))), F.lit(0).cast("decimal(22,2)")) \
        .cast("decimal(22,2)")


def kpi_columns() -> list[Column]:
    """The five headline measures as aggregate expressions (one pass)."""
    revenue = completed_revenue()
    trips = F.count_if(is_completed())
    return [
        revenue.alias("total_revenue"),
        trips.alias("total_trips"),
        ratio(F.sum(F.when(is_completed(), F.col("TotalAmount"))), trips).alias("average_fare"),
        F.avg(F.when(is_completed(), F.col("CustomerRating").cast("double"))).alias("average_customer_rating"),
        ratio(F.count_if(F.col("TripStatus") == CANCELLED), F.count(F.lit(1))).alias("cancellation_rate"),
    ]


def kpi_summary(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return fact.groupBy(*by).agg(*kpi_columns())


def total_revenue(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return fact.filter(is_completed()).groupBy(*by).agg(F.sum("TotalAmount").alias("total_revenue"))


def total_trips(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return fact.filter(is_completed()).groupBy(*by).agg(F.count(F.lit(1)).alias("total_trips"))


def with_month(fact: DataFrame, out: str = "month") -> DataFrame:
    return fact.withColumn(out, F.trunc(date_of_key("DateKey"), "month"))


def revenue_per_day(fact: DataFrame) -> DataFrame:
    """Per year and month: completed revenue over the days that had completed trips."""
    c = fact.filter(is_completed())
    agg = c.groupBy(F.floor(F.col("DateKey") / 10000).cast("int").alias("year"),
                    (F.floor(F.col("DateKey") / 100) % 100).cast("int").alias("month")).agg(
        F.sum("TotalAmount").cast("decimal(22,2)").alias("revenue"),
        F.countDistinct("DateKey").alias("active_days"))
    return agg.withColumn("revenue_per_day", ratio("revenue", "active_days"))


def daily_revenue(fact: DataFrame) -> DataFrame:
    return (fact.filter(is_completed()).groupBy("DateKey")
            .agg(F.sum("TotalAmount").cast("decimal(22,2)").alias("daily_revenue")))


def revenue_mtd(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Every calendar date with its completed revenue (0.00 when none) and the running
    month-to-date total. The window is partitioned by month: at most 31 rows each."""
    daily = daily_revenue(fact)
    cal = dates.select("DateKey", "date", "year", "month")
    joined = cal.join(daily, "DateKey", "left").withColumn(
        "daily_revenue", F.coalesce(F.col("daily_revenue"), F.lit(0).cast("decimal(22,2)")))
    w = Window.partitionBy("year", "month").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("date", "daily_revenue",
                         F.sum("daily_revenue").over(w).cast("decimal(22,2)").alias("revenue_mtd"))


def revenue_yoy(fact: DataFrame) -> DataFrame:
    """Monthly completed revenue against the same month a year earlier, found by
    calendar (a self join on year - 1), not by row position."""
    c = fact.filter(is_completed())
    monthly = c.groupBy(F.floor(F.col("DateKey") / 10000).cast("int").alias("year"),
                        (F.floor(F.col("DateKey") / 100) % 100).cast("int").alias("month")).agg(
        F.sum("TotalAmount").cast("decimal(22,2)").alias("revenue"))
    prior = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_revenue"))
    out = monthly.join(prior, ["year", "month"], "left")
    return out.select("year", "month", "revenue", "prior_revenue",
                      ratio(F.col("revenue") - F.col("prior_revenue"), "prior_revenue").alias("yoy_growth"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Each completed trip with its customer's whole completed revenue.

    Computed as an aggregate joined back rather than a window over the customer, so a
    customer holding a large share of trips is pre-aggregated map-side instead of
    landing in one task; the join back is broadcast when the per-customer table is
    small and otherwise left to adaptive skew handling."""
    c = fact.filter(is_completed())
    per_customer = c.groupBy(F.col("CustomerKey").alias("_ck")).agg(
        F.sum("TotalAmount").cast("decimal(22,2)").alias("customer_lifetime_value"))
    out = c.join(broadcast_if_small(per_customer), F.col("CustomerKey") == F.col("_ck"), "left")
    return out.select("TripKey", "CustomerKey", "DateKey", "TotalAmount", "customer_lifetime_value")


def active_drivers(dim_driver: DataFrame) -> DataFrame:
    return dim_driver.agg(F.count_if(F.col("Status") == "ACTIVE").alias("active_drivers"))


def driver_utilization(fact: DataFrame, dim_driver: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct drivers with completed trips over ACTIVE drivers, as a ratio."""
    working = fact.filter(is_completed()).groupBy(*by).agg(F.countDistinct("DriverKey").alias("working_drivers"))
    out = working.crossJoin(F.broadcast(active_drivers(dim_driver)))
    return out.withColumn("utilization", ratio("working_drivers", "active_drivers"))


def peak_hour_labels(fact_with_city: DataFrame, top: int = 3) -> DataFrame:
    per = (fact_with_city.filter(is_completed()).groupBy("pickup_city", "pickup_hour")
           .agg(F.sum("TotalAmount").cast("decimal(22,2)").alias("revenue")))
    w = Window.partitionBy("pickup_city").orderBy(F.col("revenue").desc())
    ranked = per.withColumn("revenue_rank", F.rank().over(w))
    return ranked.withColumn("label", F.when(F.col("revenue_rank") <= top, "Peak").otherwise("Off-Peak"))


def cancellation_rate(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    return fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("all_trips"),
        F.count_if(F.col("TripStatus") == CANCELLED).alias("cancelled_trips"),
    ).withColumn("cancellation_rate", ratio("cancelled_trips", "all_trips"))
