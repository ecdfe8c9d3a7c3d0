"""Governance, audit and skew jobs: masked and role-filtered views, alerts, run
traces, the skew-safe customer enrichment and the daily end-to-end run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.context import RunContext
from tierline.jobs.common import Inputs
from tierline.jobs.quality import quality_score
from tierline.operators import governance as gov
from tierline.operators.joins import broadcast_if_small, salted_join
from tierline.plans import audit

DEFAULT_ROLES = ("analyst",)
DEFAULT_ROW_ROLE = "ops_south"


def mask_pii_columns(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                     roles: Iterable[str] = DEFAULT_ROLES) -> DataFrame:
    drivers = Inputs(spark, folder, ctx).silver_drivers
    masked = gov.mask_columns(drivers, ["Email", "Phone", "LicenseNumber"], roles)
    return masked.select("DriverCode", "FirstName", "LastName", "Email", "Phone", "LicenseNumber", "Status")


def filter_trips_by_role(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                         role: str = DEFAULT_ROW_ROLE) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    loc = broadcast_if_small(inp.silver_locations.select(F.col("LocationID").alias("_lid"),
                                                         F.col("City").alias("_row_city")))
    trips = inp.silver_trips.join(loc, F.col("PickupLocationID") == F.col("_lid"), "left").drop("_lid")
    visible = gov.filter_rows_by_role(trips, inp.raw("row_policies"), role)
    return visible.select("TripCode", "PickupLocationID", "TotalAmount", "trip_date")


def mask_by_classification(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                           roles: Iterable[str] = DEFAULT_ROLES) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    classes = gov.classification_of(inp.raw("column_tags"), "customers")
    cols = ["CustomerCode", "FirstName", "LastName", "Email", "Phone", "LoyaltyTier", "PreferredPaymentMethod"]
    return gov.mask_by_classification(inp.silver_customers.select(*cols), classes, roles)


def skewed_customer_join(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                         salts: int = 16) -> DataFrame:
    """Trips enriched with customer attributes. Keys holding more than 1% of the
    trips are found from a map-side-combined count and only they are salted, so the
    hot corporate account is spread over ``salts`` tasks while every other key joins
    normally. Equal to the plain equi-join as a multiset."""
    inp = Inputs(spark, folder, ctx)
    trips = inp.silver_trips.select("TripCode", "CustomerID", "TotalAmount")
    customers = inp.silver_customers.select("CustomerID", "CustomerCode", "LoyaltyTier")
    counts = trips.groupBy("CustomerID").count()
    total = trips.count()
    hot = [r["CustomerID"] for r in counts.filter(F.col("count") > 0.01 * total).collect()
           if r["CustomerID"] is not None]
    joined = salted_join(trips, customers, "CustomerID", salts=salts, hot_keys=hot)
    return joined.select("TripCode", "CustomerID", "CustomerCode", "LoyaltyTier", "TotalAmount")


def classify_alerts(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return audit.classify_alerts(inp.raw("load_audit"), quality_score(inp), inp.ctx)


def run_trace(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    return audit.run_trace(Inputs(spark, folder, ctx).raw("load_audit"))
