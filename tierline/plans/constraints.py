"""The source database's declared NOT NULL, length and UNIQUE constraints, which raw copies
of its tables do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.dedup import latest_per_key

NULLABLE = {"loaddate", "TotalAmount", "Email", "Phone", "HomeLocationID", "VehicleMake", "VehicleModel", "VehicleYear",
            "PreferredPaymentMethod", "DropoffDateTime", "TripDurationMin", "CustomerRating", "DriverRating",
            "GatewayReference"}
# Declared text lengths; all other text columns hold 20 characters.
LENGTHS = {"ZoneName": 100, "Email": 100, "Borough": 50, "City": 50, "State": 50, "FirstName": 50, "LastName": 50,
           "VehicleMake": 50, "VehicleModel": 50, "GatewayReference": 50, "LicenseNumber": 30, "TripCode": 30,
           "PaymentCode": 30}
OTHER_LENGTH = 20
UNIQUE = {"locations": ["LocationCode"], "drivers": ["DriverCode", "LicenseNumber"], "customers": ["CustomerCode"],
          "trips": ["TripCode"], "payments": ["PaymentCode"]}


def row_constraints(raw: DataFrame) -> DataFrame:
    """NOT NULL and length violations of all columns, counted in one pass over the table."""
    rules = [(c, "not_null", F.col(c).isNull()) for c in raw.columns if c not in NULLABLE]
    rules += [(c, "max_length", F.length(c) > LENGTHS.get(c, OTHER_LENGTH)) for c, kind in raw.dtypes if kind == "string"]
    counts = raw.agg(F.count(F.lit(1)).alias("checked"),
                     *[F.count_if(broken).alias(f"_{i}") for i, (_, _, broken) in enumerate(rules)])
    found = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule_name"), F.col("checked"),
                               F.col(f"_{i}").alias("failed")) for i, (c, rule, _) in enumerate(rules)])
    return counts.select(F.inline(found))


def unique_constraint(latest: DataFrame, column: str) -> DataFrame:
    """Rows whose value another row also has; ``latest`` has one row per id."""
    per_value = latest.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    shared = F.when(F.col(column).isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)
    return per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("checked"),
                         F.coalesce(F.sum(shared), F.lit(0)).alias("failed")).select(
        F.lit(column).alias("column_name"), F.lit("unique").alias("rule_name"), "checked", "failed")


def declared_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows checked and failed per table, column and rule."""
    parts = []
    for table, raw in tables.items():
        latest = latest_per_key(raw, [raw.columns[0]])
        found = [row_constraints(raw), *[unique_constraint(latest, c) for c in UNIQUE[table]]]
        parts += [part.select(F.lit(table).alias("table_name"), "*") for part in found]
    return reduce(DataFrame.unionByName, parts)
