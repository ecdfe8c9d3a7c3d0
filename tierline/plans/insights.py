"""Operational insights: service quality, driver hours, surge revenue, payment delays,
demand and customer churn, built from Silver tables.

Trips are aggregated to the grain of the report before anything is joined or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.columns import ratio, round_half_up
from tierline.operators.cleanse import standardize_text
from tierline.operators.dedup import version_order
from tierline.operators.joins import broadcast_if_small
from tierline.plans.marts import HIGH_VALUE, SURGE_HOURS, clv_segment, completed, customer_totals

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
UNKNOWN_CITY = "Unknown"


def _micros(start: str | Column, end: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def rating_trend(trips: DataFrame, days: int = 30) -> DataFrame:
    """Per driver and calendar date, trips and mean rating of the last ``days`` days and
    the change against the window that ended ``days`` earlier.

    Trips are summed up per day first, so windows run over at most one row per driver and
    day; ratings are summed as decimals, so every trip weighs the same."""
    daily = completed(trips).filter("DriverID IS NOT NULL").groupBy(
        F.col("DriverID").alias("DriverKey"), F.col("trip_date").alias("date")).agg(
            F.count(F.lit(1)).alias("trips"), F.count("DriverRating").alias("rated"),
            F.sum("DriverRating").alias("ratings"))
    spine = daily.groupBy("DriverKey").agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        "DriverKey", F.explode(F.sequence("lo", "hi")).alias("date"))
    by_date = Window.partitionBy("DriverKey").orderBy("date")
    window = by_date.rowsBetween(1 - days, 0)
    out = spine.join(daily, ["DriverKey", "date"], "left").select(
        "DriverKey", "date",
        F.coalesce(F.sum("trips").over(window), F.lit(0)).alias("trips_30d"),
        F.coalesce(F.sum("rated").over(window), F.lit(0)).alias("rated_trips_30d"),
        F.sum("ratings").over(window).alias("_ratings"))
    out = out.withColumn("avg_rating_30d", ratio("_ratings", "rated_trips_30d")).drop("_ratings")
    return out.withColumn("rating_change", F.col("avg_rating_30d") - F.lag("avg_rating_30d", days).over(by_date))


def settlement_lag(payments: DataFrame, trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hours from dropoff to the first successful version of each payment, per method and
    month of the dropoff. ``payments`` holds all versions. Quantiles are mergeable
    summaries whose rank error is at most 1/``accuracy`` of the group."""
    succeeded = payments.filter(F.upper(F.trim("PaymentStatus")) == "SUCCESS")
    earliest = Window.partitionBy("PaymentCode").orderBy(
        F.col("ModifiedDate").asc(), *version_order(payments)[1:])
    settled = succeeded.withColumn("_rn", F.row_number().over(earliest)).filter("_rn = 1")
    settled = standardize_text(settled.select("TripID", "PaymentMethod", "ModifiedDate"), {"PaymentMethod": "upper"})
    dropped = trips.filter("DropoffDateTime IS NOT NULL").select("TripID", "DropoffDateTime")
    lags = settled.join(dropped, "TripID").select(
        "PaymentMethod", F.trunc(F.to_date("DropoffDateTime"), "month").alias("month"),
        (_micros("DropoffDateTime", "ModifiedDate") / MICROS_PER_HOUR).alias("hours"))
    per = lags.groupBy("PaymentMethod", "month").agg(
        F.count(F.lit(1)).alias("payments"), F.avg("hours").alias("avg_hours"),
        F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return per.select("PaymentMethod", "month", "payments", "avg_hours",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50_hours", "p90_hours", "p99_hours"))])


def surge_revenue(trips: DataFrame, locations: DataFrame, factor: str = "1.5") -> DataFrame:
    """What the surge multiplier added to completed trips, per pickup and dropoff city.
    Charged amounts include the multiplier, so the base price is the amount divided by it."""
    surge = F.col("pickup_hour").isin(*SURGE_HOURS)
    pairs = completed(trips).groupBy("PickupLocationID", "DropoffLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(surge).alias("surge_trips"),
        F.sum("TotalAmount").alias("revenue"), F.sum(F.when(surge, F.col("TotalAmount"))).alias("surge_revenue"))
    cities = broadcast_if_small(locations.select("LocationID", "City"))
    pickup = cities.select(F.col("LocationID").alias("PickupLocationID"), F.col("City").alias("_from"))
    dropoff = cities.select(F.col("LocationID").alias("DropoffLocationID"), F.col("City").alias("_to"))
    per = (pairs.join(pickup, "PickupLocationID", "left").join(dropoff, "DropoffLocationID", "left")
           .groupBy(F.coalesce("_from", F.lit(UNKNOWN_CITY)).alias("pickup_city"),
                    F.coalesce("_to", F.lit(UNKNOWN_CITY)).alias("dropoff_city"))
           .agg(F.sum("trips").alias("trips"), F.sum("surge_trips").alias("surge_trips"),
                F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
                F.coalesce(F.sum("surge_revenue"), F.lit(0)).cast("decimal(22,2)").alias("surge_revenue")))
    base = F.col("surge_revenue") / F.lit(factor).cast("decimal(4,2)")
    return (per.withColumn("surge_uplift", round_half_up(F.col("surge_revenue") - base, 2, "decimal(22,2)"))
            .withColumn("uplift_share", ratio("surge_uplift", "revenue")))


def driver_shifts(trips: DataFrame, break_hours: float = 4) -> DataFrame:
    """Driver shifts with busy and idle minutes. A trip joins the running shift if its pickup
    is at most ``break_hours`` after the latest dropoff so far.

    Both windows stream over one driver's trips in time order; a driver's own trips are
    bounded by the hours they can drive."""
    by_time = Window.partitionBy("DriverID").orderBy("PickupDateTime", "DropoffDateTime", "TripCode")
    done = completed(trips).filter("DropoffDateTime IS NOT NULL").select(
        "DriverID", "TripCode", "PickupDateTime", "DropoffDateTime",
        F.max("DropoffDateTime").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("_free"))
    gap = _micros("_free", "PickupDateTime")
    starts = F.coalesce(gap > int(break_hours * MICROS_PER_HOUR), F.lit(True))
    busy = F.greatest(_micros(F.greatest("PickupDateTime", "_free"), F.col("DropoffDateTime")), F.lit(0))
    numbered = done.withColumn("_busy", busy).withColumn("_shift", F.sum(starts.cast("int")).over(by_time))
    length = _micros("shift_start", "shift_end")
    shifts = numbered.groupBy("DriverID", "_shift").agg(
        F.min("PickupDateTime").alias("shift_start"), F.max("DropoffDateTime").alias("shift_end"),
        F.count(F.lit(1)).alias("trips"), F.sum("_busy").alias("_busy"))
    return shifts.select("DriverID", "shift_start", "shift_end", "trips",
                         (F.col("_busy") / MICROS_PER_MINUTE).alias("busy_minutes"),
                         ((length - F.col("_busy")) / MICROS_PER_MINUTE).alias("idle_minutes"),
                         ratio("_busy", length).alias("utilization"))


def hourly_demand(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Completed trips per pickup city, date and hour; hours without trips have no row."""
    per = completed(trips).groupBy("PickupLocationID", F.col("trip_date").alias("date"), "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"))
    cities = broadcast_if_small(locations.select(F.col("LocationID").alias("PickupLocationID"), "City"))
    return per.join(cities, "PickupLocationID", "left").groupBy(
        F.coalesce("City", F.lit(UNKNOWN_CITY)).alias("pickup_city"), "date", "pickup_hour").agg(
            F.sum("trips").alias("trips"))


def demand_forecast(demand: DataFrame, held_out_days: int = 28) -> DataFrame:
    """Forecast of the last ``held_out_days`` dates beside what happened: each city's mean
    demand at the same weekday and hour over all earlier dates, quiet hours included.
    A weekday that the earlier dates lack is forecast as 0."""
    bounds = demand.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        "lo", "hi", F.date_sub("hi", held_out_days).alias("cut"))
    bounds = F.broadcast(bounds)
    weekday = F.weekday("date").alias("weekday")
    days = bounds.filter("lo <= cut").select(F.explode(F.sequence("lo", "cut")).alias("date")).groupBy(weekday).agg(
        F.count(F.lit(1)).alias("days"))
    earlier = demand.crossJoin(bounds).filter("date <= cut")
    usual = earlier.groupBy("pickup_city", weekday, "pickup_hour").agg(F.sum("trips").alias("total"))
    rows = (earlier.select("pickup_city").distinct()
            .crossJoin(bounds.select(F.explode(F.sequence(F.date_add("cut", 1), "hi")).alias("date")))
            .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .withColumn("weekday", F.weekday("date")))
    return (rows.join(demand, ["pickup_city", "date", "pickup_hour"], "left")
            .join(usual, ["pickup_city", "weekday", "pickup_hour"], "left").join(F.broadcast(days), "weekday", "left")
            .select("pickup_city", "date", "pickup_hour", F.coalesce("trips", F.lit(0)).alias("actual_trips"),
                    F.coalesce(ratio("total", "days"), F.lit(0.0)).alias("predicted_trips")))


def churn_watch(trips: DataFrame, customers: DataFrame, factor: float = 2) -> DataFrame:
    """High-value customers whose time since the last ride exceeds ``factor`` times their
    usual gap between active days."""
    totals = customer_totals(trips).filter((clv_segment() == HIGH_VALUE) & (F.col("active_days") >= 2))
    today = F.broadcast(completed(trips).agg(F.max("trip_date").alias("_today")))
    dims = customers.select("CustomerID", "CustomerCode", "LoyaltyTier")
    out = totals.join(dims, "CustomerID").crossJoin(today).select(
        "CustomerCode", "CustomerID", "LoyaltyTier", F.col("lifetime_value").cast("decimal(22,2)").alias("lifetime_value"),
        "last_ride_date",
        ratio(F.datediff("last_ride_date", "first_ride_date"), F.col("active_days") - 1).alias("usual_gap_days"),
        F.datediff("_today", "last_ride_date").alias("days_since_last_ride"))
    return out.filter(F.col("days_since_last_ride") > factor * F.col("usual_gap_days"))


def rating_hotspots(trips: DataFrame, periods: DataFrame, locations: DataFrame) -> DataFrame:
    """Driver ratings by the vehicle driven at the time, by pickup zone and by both.

    ``periods`` is the driver history. Each driver's few periods become intervals, the first
    one open to the past, so that every trip meets exactly one of them."""
    start = Window.partitionBy("DriverKey").orderBy("valid_from")
    vehicles = (periods.groupBy("DriverKey", "valid_from")
                .agg(F.min_by(F.struct("VehicleMake", "VehicleModel"), "DriverCode").alias("vehicle"))
                .select("DriverKey", "vehicle.*", F.lead("valid_from").over(start).alias("_until"),
                        F.when(F.row_number().over(start) > 1, F.col("valid_from")).alias("_from")))
    rated = completed(trips).filter("DriverRating IS NOT NULL").select(
        "DriverID", "PickupLocationID", "PickupDateTime", "DriverRating")
    at_the_time = ((F.col("DriverID") == F.col("DriverKey"))
                   & (F.col("_from").isNull() | (F.col("PickupDateTime") >= F.col("_from")))
                   & (F.col("_until").isNull() | (F.col("PickupDateTime") < F.col("_until"))))
    per = rated.join(vehicles, at_the_time, "left").groupBy(
        F.coalesce("VehicleMake", F.lit("UNKNOWN")).alias("VehicleMake"),
        F.coalesce("VehicleModel", F.lit("UNKNOWN")).alias("VehicleModel"), "PickupLocationID").agg(
            F.count(F.lit(1)).alias("n"), F.sum("DriverRating").alias("ratings"))
    zones = broadcast_if_small(locations.select(F.col("LocationID").alias("PickupLocationID"), "ZoneName", "City"))
    per = per.join(zones, "PickupLocationID", "left").withColumns(
        {c: F.coalesce(c, F.lit(UNKNOWN_CITY)) for c in ("ZoneName", "City")})
    make, model, zone, city = (F.col(c) for c in ("VehicleMake", "VehicleModel", "ZoneName", "City"))
    level = (F.when(F.grouping("VehicleMake") == 1, "zone").when(F.grouping("ZoneName") == 1, "vehicle")
             .otherwise("both"))
    grouped = per.groupingSets([[make, model], [zone, city], [make, model, zone, city]], make, model, zone, city).agg(
        level.alias("level"), F.sum("n").alias("rated_trips"), F.sum("ratings").alias("ratings"))
    overall = F.broadcast(rated.agg(F.avg(F.col("DriverRating").cast("double")).alias("_mean")))
    mean = ratio("ratings", "rated_trips")
    return grouped.crossJoin(overall).select(
        "level", "VehicleMake", "VehicleModel", "ZoneName", "City", "rated_trips",
        mean.alias("avg_driver_rating"), (mean - F.col("_mean")).alias("rating_gap"))


def load_reliability(audit: DataFrame) -> DataFrame:
    """Per processing step and month: runs, failures, run time, and hours from a failure to
    the step's next success. Repeated audit rows count once; running steps are left out."""
    step = ["PipelineName", "SourceTable"]
    ended = F.coalesce("EndTime", "StartTime")
    runs = audit.distinct().filter("Status <> 'InProgress'").select(
        *step, "Status", "DurationSeconds", F.trunc(F.to_date("StartTime"), "month").alias("month"),
        F.unix_micros(ended.cast("timestamp")).alias("_end"))
    # Latest first, so that "later than this row" is a frame that only grows.
    later = Window.partitionBy(*step).orderBy(F.col("_end").desc()).rangeBetween(Window.unboundedPreceding, -1)
    succeeded, failed = F.col("Status") == "Succeeded", F.col("Status") == "Failed"
    runs = runs.withColumn("_next", F.min(F.when(succeeded, F.col("_end"))).over(later))
    out = runs.groupBy(*step, "month").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failed_runs"),
        F.avg(F.when(succeeded, F.col("DurationSeconds"))).alias("avg_duration_seconds"),
        F.avg(F.when(failed, (F.col("_next") - F.col("_end")) / MICROS_PER_HOUR)).alias("avg_recovery_hours"))
    return out.select(*step, "month", "runs", "failed_runs", ratio("failed_runs", "runs").alias("failure_rate"),
                      "avg_duration_seconds", "avg_recovery_hours")
