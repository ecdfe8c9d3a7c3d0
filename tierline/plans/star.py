"""Star schema for BI: one trip fact and the driver, customer, date and location
dimensions. Dimension keys are the source surrogate ids; orphan fact keys are kept."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.columns import date_key, full_name, iso_weekday
from tierline.operators.joins import broadcast_if_small

FACT_COLUMNS = ["TripKey", "DateKey", "DriverKey", "CustomerKey", "PickupLocationKey", "DropoffLocationKey",
                "TripDistanceMiles", "FareAmount", "TipAmount", "TotalAmount", "CustomerRating", "DriverRating",
                "TripDurationMin", "TripStatus", "pickup_hour"]


def fact_trips(trips: DataFrame) -> DataFrame:
    """One row per Silver trip, every status, with the hour of pickup."""
    return trips.select(
        F.col("TripID").alias("TripKey"),
        date_key("trip_date").alias("DateKey"),
        F.col("DriverID").alias("DriverKey"),
        F.col("CustomerID").alias("CustomerKey"),
        F.col("PickupLocationID").alias("PickupLocationKey"),
        F.col("DropoffLocationID").alias("DropoffLocationKey"),
        "TripDistanceMiles", "FareAmount", "TipAmount", "TotalAmount", "CustomerRating", "DriverRating",
        F.col("TripDurationMinCalc").alias("TripDurationMin"),
        "TripStatus", "pickup_hour",
    )


def fact_month(fact: DataFrame) -> DataFrame:
    """The fact with ``DateMonth`` (yyyyMM), the folder level it is stored under."""
    return fact.withColumn("DateMonth", F.floor(F.col("DateKey") / 100).cast("int"))


def date_of_key(key: str = "DateKey"):
    k = F.col(key)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def dim_driver(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        F.col("DriverID").alias("DriverKey"), "DriverCode", full_name("FirstName", "LastName").alias("FullName"),
        "Status", "VehicleMake", "VehicleModel", "HireDate", "HomeLocationID")


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("CustomerID").alias("CustomerKey"), "CustomerCode",
        full_name("FirstName", "LastName").alias("FullName"), "LoyaltyTier", "SignupDate", "HomeLocationID")


def dim_location(locations: DataFrame) -> DataFrame:
    return locations.select(
        F.col("LocationID").alias("LocationKey"), "LocationCode", "ZoneName", "Borough", "City", "State",
        "Latitude", "Longitude")


def calendar(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar rows for ``dates`` (one column ``date``) with ISO weeks and
    weekdays, weekend flags and the holidays that apply to every city."""
    all_cities = (holidays.filter(F.col("City").isNull())
                  .groupBy("holiday_date").agg(F.min("holiday_name").alias("holiday_name")))
    d = F.col("date")
    return (dates.join(broadcast_if_small(all_cities), d == F.col("holiday_date"), "left")
            .select(
                date_key(d).alias("DateKey"), d,
                F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                F.date_format(d, "MMMM").alias("month_name"),
                F.weekofyear(d).alias("iso_week"),
                iso_weekday(d).alias("weekday"),
                F.date_format(d, "EEEE").alias("weekday_name"),
                (iso_weekday(d) >= 6).alias("is_weekend"),
                F.col("holiday_name").isNotNull().alias("is_holiday"),
                "holiday_name",
            ))


def dim_date(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every date from the first to the last trip date, none missing."""
    bounds = trips.agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi"))
    dates = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar(dates, holidays)


def dim_date_range(spark, start: dt.date, end: dt.date, holidays: DataFrame) -> DataFrame:
    dates = spark.createDataFrame([(start, end)], "lo date, hi date").select(
        F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar(dates, holidays)


def star_join(fact: DataFrame, drivers: DataFrame, customers: DataFrame, dates: DataFrame,
              locations: DataFrame) -> DataFrame:
    """Each fact row with its dimensions; location joined as pickup and as dropoff.

    Dimensions are unique on their keys, so left joins neither drop nor repeat
    facts. The calendar and the location table are small and broadcast after a
    size check; drivers and customers grow with the data and are left to the planner.
    """
    d = drivers.select(F.col("DriverKey").alias("_dk"), F.col("FullName").alias("driver_name"), "VehicleMake")
    c = customers.select(F.col("CustomerKey").alias("_ck"), F.col("FullName").alias("customer_name"), "LoyaltyTier")
    cal = broadcast_if_small(dates.select(F.col("DateKey").alias("_datek"), "weekday_name"))
    loc = locations.select("LocationKey", "ZoneName", "City")
    pu = broadcast_if_small(loc.select(F.col("LocationKey").alias("_pk"), F.col("ZoneName").alias("pickup_zone"),
                                       F.col("City").alias("pickup_city")))
    do = broadcast_if_small(loc.select(F.col("LocationKey").alias("_dok"), F.col("ZoneName").alias("dropoff_zone"),
                                       F.col("City").alias("dropoff_city")))
    out = (fact.join(d, fact.DriverKey == d._dk, "left")
           .join(c, fact.CustomerKey == c._ck, "left")
           .join(cal, fact.DateKey == cal._datek, "left")
           .join(pu, fact.PickupLocationKey == pu._pk, "left")
           .join(do, fact.DropoffLocationKey == do._dok, "left"))
    return out.select("TripKey", "DateKey", "TotalAmount", "TripStatus", "driver_name", "VehicleMake",
                      "customer_name", "LoyaltyTier", "weekday_name", "pickup_zone", "pickup_city",
                      "dropoff_zone", "dropoff_city")


def with_pickup_city(fact: DataFrame, locations: DataFrame, out: str = "pickup_city") -> DataFrame:
    """Fact rows with the pickup location's city, 'Unknown' when the location is absent."""
    loc = broadcast_if_small(locations.select(F.col("LocationKey").alias("_lk"), F.col("City").alias("_city")))
    return (fact.join(loc, fact.PickupLocationKey == loc._lk, "left")
            .withColumn(out, F.coalesce(F.col("_city"), F.lit("Unknown"))).drop("_lk", "_city"))
