"""Column masking and row-level access by role.

Roles are an argument (Apache Spark has no session identity function); masks are
plain ``when`` expressions, so a masked view stays a projection over the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MASK = "***MASKED***"
PII_READERS = "pii_readers"
FINANCE_READERS = "finance_readers"
# Which role may read each classification unmasked; Public needs none.
CLASS_ROLES = {"PII": PII_READERS, "Financial": FINANCE_READERS}


def mask_columns(df: DataFrame, columns: Sequence[str], roles: Iterable[str], privileged: str = PII_READERS
                 ) -> DataFrame:
    """Outside the privileged role every value of ``columns``, NULL too, becomes the
    mask; non-string columns become NULL."""
    if privileged in set(roles):
        return df
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: (F.lit(MASK) if isinstance(types[c], StringType) else F.lit(None).cast(types[c]))
                           for c in columns})


def filter_rows_by_role(df: DataFrame, policy: DataFrame, role: str, city_of_row: str = "_row_city") -> DataFrame:
    """Rows whose city the role is granted (cities compared trimmed, ignoring case);
    a policy row with a NULL city grants every row. The policy is reduced to the
    role's distinct grants first, so the semi join never repeats a row."""
    grants = policy.filter(F.col("role_name") == role).select(
        F.lower(F.trim(F.col("City"))).alias("_grant"))
    all_cities = grants.filter(F.col("_grant").isNull()).limit(1).withColumn("_all", F.lit(True)).drop("_grant")
    named = grants.filter(F.col("_grant").isNotNull()).distinct()
    row_city = F.lower(F.trim(F.col(city_of_row)))
    by_city = df.join(F.broadcast(named), row_city == F.col("_grant"), "left_semi")
    everything = df.crossJoin(F.broadcast(all_cities)).drop("_all")
    # A NULL-city grant admits every row; otherwise only rows of granted cities.
    return everything.unionByName(by_city.join(F.broadcast(all_cities), how="left_anti"))


def classification_of(tags: DataFrame, table: str) -> dict[str, str]:
    """Column (lower case) -> classification for one table; tag rows are control data."""
    rows = (tags.filter(F.lower("table_name") == table.lower())
            .select(F.lower("column_name").alias("c"), "classification").distinct().collect())
    return {r["c"]: r["classification"] for r in rows}


def mask_by_classification(df: DataFrame, classes: Mapping[str, str], roles: Iterable[str]) -> DataFrame:
    """Mask each column whose classification needs a role the caller lacks;
    untagged columns count as Public."""
    have = set(roles)
    to_mask = [c for c in df.columns
               if CLASS_ROLES.get(classes.get(c.lower(), "Public")) not in (None, *have)]
    return mask_columns(df, to_mask, [], privileged="\0")
