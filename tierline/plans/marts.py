"""Gold marts over Silver tables: drivers, customers, pickup hours and zones.

Every mart aggregates completed trips first and only then joins the (much smaller)
dimension rows, so the wide join never sees per-trip rows. Aggregations are
hash aggregates with map-side partial aggregation; ranks run over the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.context import RunContext
from tierline.functions.columns import round_half_up
from tierline.operators.cleanse import stamp_gold
from tierline.operators.joins import broadcast_if_small
from tierline.operators.ranking import with_ranks

COMPLETED = "COMPLETED"
SURGE_HOURS = (7, 8, 17, 18)
HIGH_VALUE = "High Value"


def completed(trips: DataFrame) -> DataFrame:
    return trips.filter(F.col("TripStatus") == COMPLETED)


def driver_daily(trips: DataFrame) -> DataFrame:
    """Per driver and trip date: completed trips and revenue."""
    return (completed(trips).groupBy("DriverID", "trip_date")
            .agg(F.count("TripID").alias("daily_trips"), F.sum("TotalAmount").alias("daily_revenue")))


def driver_totals(trips: DataFrame) -> DataFrame:
    agg = completed(trips).groupBy("DriverID").agg(
        F.count("TripID").alias("total_trips"),
        F.sum("TotalAmount").alias("total_revenue"),
        F.avg(F.col("DriverRating").cast("double")).alias("average_rating"),
        F.avg(F.col("TripDistanceMiles").cast("double")).alias("avg_trip_distance"),
        F.countDistinct("trip_date").alias("active_days"),
        F.min("trip_date").alias("first_trip_date"),
        F.max("trip_date").alias("last_trip_date"),
    )
    return agg.withColumn(
        "revenue_per_day",
        round_half_up(F.try_divide(F.col("total_revenue"), F.col("active_days")), 2, "decimal(22,2)"))


def driver_summary(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Driver totals joined to the driver's attributes."""
    dims = drivers.select("DriverID", "DriverCode", "FirstName", "LastName", "Status", "HomeLocationID")
    return driver_totals(trips).join(dims, "DriverID", "inner").select(
        "DriverID", "DriverCode", "FirstName", "LastName", "Status", "HomeLocationID",
        "total_trips", "total_revenue", "average_rating", "avg_trip_distance", "active_days",
        "first_trip_date", "last_trip_date", "revenue_per_day")


def driver_performance(trips: DataFrame, drivers: DataFrame, ctx: RunContext) -> DataFrame:
    """The driver summary, ranked by revenue overall and within the driver's status."""
    out = with_ranks(driver_summary(trips, drivers), "total_revenue",
                     {"revenue_rank_overall": [], "revenue_rank_within_status": ["Status"]})
    return stamp_gold(out, ctx)


def payment_usage(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment rows per customer and method over completed trips (any payment status)."""
    t = completed(trips).select("TripID", "CustomerID")
    p = payments.select("TripID", "PaymentMethod")
    return t.join(p, "TripID", "inner").groupBy("CustomerID", "PaymentMethod").agg(
        F.count(F.lit(1)).alias("usage_count"))


def preferred_payment(usage: DataFrame) -> DataFrame:
    """Usage with ``is_preferred``: the most used method, ties to the first alphabetically."""
    w = Window.partitionBy("CustomerID").orderBy(F.col("usage_count").desc(), F.col("PaymentMethod").asc_nulls_last())
    return usage.withColumn("is_preferred", F.row_number().over(w) == 1)


def customer_totals(trips: DataFrame) -> DataFrame:
    agg = completed(trips).groupBy("CustomerID").agg(
        F.count("TripID").alias("total_rides"),
        F.sum("TotalAmount").alias("lifetime_value"),
        F.avg(F.col("TripDistanceMiles").cast("double")).alias("avg_trip_distance"),
        F.min("trip_date").alias("first_ride_date"),
        F.max("trip_date").alias("last_ride_date"),
        F.countDistinct("trip_date").alias("active_days"),
    )
    span = F.greatest(F.datediff("last_ride_date", "first_ride_date"), F.lit(1))
    # rides / (span / 30) computed exactly in decimal, then rounded half up.
    freq = F.col("total_rides").cast("decimal(20,0)") * F.lit(30) / span.cast("decimal(10,0)")
    return agg.withColumn("ride_frequency_per_month", round_half_up(freq, 2).cast("double"))


def clv_segment(value: str = "lifetime_value") -> Column:
    return F.when(F.col(value) >= 1000, HIGH_VALUE).when(F.col(value) >= 300, "Mid Value").otherwise("Low Value")


def customer_behavior(trips: DataFrame, customers: DataFrame, payments: DataFrame, ctx: RunContext) -> DataFrame:
    dims = customers.select("CustomerID", "CustomerCode", "FirstName", "LastName", "LoyaltyTier")
    pref = (preferred_payment(payment_usage(trips, payments)).filter("is_preferred")
            .select("CustomerID", F.col("PaymentMethod").alias("actual_preferred_payment_method")))
    out = customer_totals(trips).join(dims, "CustomerID", "inner").join(pref, "CustomerID", "left")
    out = out.select(
        "CustomerID", "CustomerCode", "FirstName", "LastName", "LoyaltyTier", "total_rides", "lifetime_value",
        "avg_trip_distance", "first_ride_date", "last_ride_date", "active_days", "ride_frequency_per_month",
        "actual_preferred_payment_method", clv_segment().alias("clv_segment"))
    return stamp_gold(out, ctx)


def hourly_revenue(trips: DataFrame) -> DataFrame:
    return completed(trips).groupBy("pickup_hour").agg(
        F.count("TripID").alias("trip_count"),
        F.sum("TotalAmount").alias("revenue"),
        F.countDistinct("DriverID").alias("distinct_drivers_active"),
    )


def active_driver_count(drivers: DataFrame) -> DataFrame:
    """One row: the number of drivers whose status is ACTIVE."""
    return drivers.agg(F.count_if(F.col("Status") == "ACTIVE").alias("active_drivers"))


def peak_hours(trips: DataFrame, drivers: DataFrame, top: int = 3) -> DataFrame:
    hourly = hourly_revenue(trips).crossJoin(F.broadcast(active_driver_count(drivers)))
    w = Window.orderBy(F.col("revenue").desc())
    return hourly.select(
        "pickup_hour", "trip_count", "revenue", "distinct_drivers_active",
        round_half_up(F.try_divide((F.col("distinct_drivers_active") * 100).cast("decimal(20,0)"),
                                   F.col("active_drivers").cast("decimal(20,0)")), 2)
        .cast("double").alias("driver_utilization_pct"),
        F.rank().over(w).alias("revenue_rank"),
    ).withColumn("is_peak_hour", F.col("revenue_rank") <= top)


def peak_zones(trips: DataFrame, locations: DataFrame, top: int = 5) -> DataFrame:
    zones = broadcast_if_small(locations.select("LocationID", "ZoneName", "City"))
    t = completed(trips).select("PickupLocationID", "TripID", "TotalAmount")
    grouped = (t.join(zones, t.PickupLocationID == zones.LocationID, "inner")
               .groupBy("ZoneName", "City")
               .agg(F.count("TripID").alias("pickup_count"), F.sum("TotalAmount").alias("zone_revenue")))
    w = Window.orderBy(F.col("pickup_count").desc())
    return grouped.withColumn("zone_rank", F.rank().over(w)).withColumn("is_peak_zone", F.col("zone_rank") <= top)


def surge_multiplier(trips: DataFrame, hours=SURGE_HOURS, factor: float = 1.5) -> DataFrame:
    return trips.select(
        "TripCode", "pickup_hour",
        F.when(F.col("pickup_hour").isin(*hours), F.lit(factor)).otherwise(F.lit(1.0)).cast("double")
        .alias("surge_multiplier"))
