"""Reference SQL (DuckDB dialect) for the data quality jobs."""

from __future__ import annotations

import re

from tierline.context import DEFAULT_NOW, DEFAULT_RUN_ID
from tierline.jobs.gold_sql import round_div_sql
from tierline.jobs.silver_sql import latest_sql, silver_cte
from tierline.plans.constraints import LENGTHS, NULLABLE, OTHER_LENGTH, UNIQUE
from tierline.sources.schemas import SOURCE_DDL

NOW = f"TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}'"

RULES = [
    ("NullCheck_TripID", "Null", "Critical", "TripID IS NULL"),
    ("NullCheck_DriverID", "Null", "Critical", "DriverID IS NULL"),
    ("NullCheck_CustomerID", "Null", "Critical", "CustomerID IS NULL"),
    ("DuplicateCheck_TripCode", "Duplicate", "Warning",
     "coalesce(TripCode IS NOT NULL AND count(*) OVER (PARTITION BY TripCode) > 1, false)"),
    ("RangeCheck_FareAmount", "Range", "Warning", "coalesce(FareAmount < 0 OR FareAmount > 1000, false)"),
    ("RangeCheck_TripDistanceMiles", "Range", "Warning",
     "coalesce(TripDistanceMiles < 0 OR TripDistanceMiles > 500, false)"),
    ("DateValidityCheck_PickupDateTime", "Format", "Critical",
     f"coalesce(PickupDateTime < TIMESTAMP '2015-01-01 00:00:00' OR PickupDateTime > {NOW}, false)"),
    ("ReferentialCheck_DriverID", "Referential", "Critical",
     "DriverID IS NULL OR DriverID NOT IN (SELECT DriverID FROM silver_drivers WHERE DriverID IS NOT NULL)"),
    ("ReferentialCheck_CustomerID", "Referential", "Critical",
     "CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM silver_customers WHERE CustomerID IS NOT NULL)"),
]

FLAGS_CTE = (f"{silver_cte()}, flags AS (SELECT t.*, "
             + ", ".join(f"({cond}) AS f{i}" for i, (_, _, _, cond) in enumerate(RULES))
             + " FROM silver_trips t)")

TRIPS_QUALITY_AUDIT_SQL = FLAGS_CTE + " " + " UNION ALL ".join(
    f"SELECT '{DEFAULT_RUN_ID}' AS RunID, 'silver' AS LayerName, 'trips' AS TableName, '{name}' AS RuleName, "
    f"'{cat}' AS RuleCategory, count(*) AS RecordsChecked, count(*) FILTER (WHERE f{i}) AS RecordsFailed, "
    f"CAST(CASE WHEN count(*) = 0 THEN 100 ELSE "
    f"{round_div_sql(f'(count(*) - count(*) FILTER (WHERE f{i})) * 100', 'count(*)')} END AS DECIMAL(5,2)) "
    f"AS QualityScorePct, '{sev}' AS Severity, {NOW} AS ExecutionDateTime FROM flags"
    for i, (name, cat, sev, _) in enumerate(RULES))

TRIPS_QUALITY_QUARANTINE_SQL = FLAGS_CTE + " " + " UNION ALL ".join(
    f"SELECT TripID, TripCode, DriverID, CustomerID, FareAmount, TripDistanceMiles, PickupDateTime, "
    f"'{name}' AS _dq_rule_name, '{DEFAULT_RUN_ID}' AS _dq_run_id, {NOW} AS _dq_flagged_ts FROM flags WHERE f{i}"
    for i, (name, _, _, _) in enumerate(RULES))

_FAILS = " + ".join(f"CAST(f{i} AS INTEGER)" for i in range(len(RULES)))

TRIPS_QUALITY_SCORE_SQL = f"""{FLAGS_CTE},
s AS (SELECT count(*) AS rows, CAST(coalesce(sum({_FAILS}), 0) AS BIGINT) AS failures,
             count(*) FILTER (WHERE {_FAILS} = 0) AS clean FROM flags)
SELECT 'trips' AS table_name, rows, failures,
       CAST(CASE WHEN rows = 0 THEN 100 ELSE {round_div_sql('(rows - failures) * 100', 'rows')} END AS DECIMAL(6,2))
       AS quality_score,
       CAST(CASE WHEN rows = 0 THEN 100 ELSE {round_div_sql('clean * 100', 'rows')} END AS DECIMAL(5,2)) AS row_pass_pct,
       CASE WHEN rows = 0 THEN true ELSE {round_div_sql('(rows - failures) * 100', 'rows')} >= 95 END AS passed,
       CASE WHEN rows = 0 OR {round_div_sql('(rows - failures) * 100', 'rows')} >= 95 THEN 'continue' ELSE 'alert' END
       AS action
FROM s
"""


def _check(table: str, column: str, rule: str, fails: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, count(*) AS checked, "
            f"count(*) FILTER (WHERE {fails}) AS failed FROM {table}")


def _fk(col: str, parent: str, pk: str, null_fails: bool) -> str:
    missing = f"{col} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)"
    return f"({col} IS NULL OR {missing})" if null_fails else f"({col} IS NOT NULL AND {missing})"


def _enum(col: str, values: list[str]) -> str:
    return f"NOT coalesce({col} IN ({', '.join(repr(v) for v in values)}), false)"


SOURCE_CONSTRAINT_CHECK_SQL = " UNION ALL ".join([
    _check("drivers", "Status", "status_enum", _enum("Status", ["Active", "Inactive", "Suspended"])),
    _check("drivers", "HomeLocationID", "fk_home_location", _fk("HomeLocationID", "locations", "LocationID", False)),
    _check("customers", "HomeLocationID", "fk_home_location",
           _fk("HomeLocationID", "locations", "LocationID", False)),
    _check("trips", "TripStatus", "status_enum", _enum("TripStatus", ["Completed", "Cancelled", "NoShow"])),
    _check("trips", "CustomerRating", "rating_1_5", "coalesce(CustomerRating < 1 OR CustomerRating > 5, false)"),
    _check("trips", "DriverRating", "rating_1_5", "coalesce(DriverRating < 1 OR DriverRating > 5, false)"),
    _check("trips", "TripDistanceMiles", "non_negative", "coalesce(TripDistanceMiles < 0, false)"),
    _check("trips", "FareAmount", "non_negative", "coalesce(FareAmount < 0, false)"),
    _check("trips", "DriverID", "fk_driver", _fk("DriverID", "drivers", "DriverID", True)),
    _check("trips", "CustomerID", "fk_customer", _fk("CustomerID", "customers", "CustomerID", True)),
    _check("trips", "PickupLocationID", "fk_pickup", _fk("PickupLocationID", "locations", "LocationID", True)),
    _check("trips", "DropoffLocationID", "fk_dropoff", _fk("DropoffLocationID", "locations", "LocationID", True)),
    _check("payments", "PaymentStatus", "status_enum",
           _enum("PaymentStatus", ["Success", "Failed", "Refunded", "Pending"])),
    _check("payments", "PaymentMethod", "method_enum", _enum("PaymentMethod", ["Card", "Wallet", "Cash", "Corporate"])),
    _check("payments", "Amount", "non_negative", "coalesce(Amount < 0, false)"),
    _check("payments", "TripID", "fk_trip", _fk("TripID", "trips", "TripID", True)),
])

DAILY_VOLUME_ANOMALIES_SQL = """
WITH c AS (SELECT loaddate, count(*) AS n FROM trips GROUP BY loaddate),
spine AS (SELECT CAST(unnest(generate_series(min(loaddate), max(loaddate), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
daily AS (SELECT spine.d AS loaddate, coalesce(c.n, 0) AS row_count FROM spine LEFT JOIN c ON spine.d = c.loaddate),
w AS (SELECT loaddate, row_count, avg(CAST(row_count AS DOUBLE)) OVER (ORDER BY loaddate ROWS BETWEEN 7 PRECEDING
      AND 1 PRECEDING) AS trailing_avg FROM daily)
SELECT loaddate, row_count, trailing_avg,
       coalesce(trailing_avg IS NOT NULL AND abs(row_count - trailing_avg) > 0.5 * trailing_avg, false) AS is_anomaly
FROM w
"""


def declared_constraints_sql() -> str:
    """One SELECT per table, column and rule."""
    parts = []
    for table, ddl in ((t, SOURCE_DDL[t]) for t in UNIQUE):
        columns = re.findall(r"(\w+) ([a-z_]+)(?:\([0-9,]+\))?(?:, |$)", ddl)
        row = f"SELECT '{table}' AS table_name, '{{c}}' AS column_name, '{{rule}}' AS rule_name, count(*) AS checked, "
        for c, kind in columns:
            if c not in NULLABLE:
                parts.append(row.format(c=c, rule="not_null") + f"count(*) - count({c}) AS failed FROM {table}")
            if kind == "string":
                parts.append(row.format(c=c, rule="max_length")
                             + f"count(*) FILTER (WHERE length({c}) > {LENGTHS.get(c, OTHER_LENGTH)}) FROM {table}")
        for c in UNIQUE[table]:
            parts.append(row.format(c=c, rule="unique") + f"count(*) FILTER (WHERE {c} IS NOT NULL AND n > 1) FROM "
                         f"(SELECT {c}, count(*) OVER (PARTITION BY {c}) AS n FROM ({latest_sql(table, columns[0][0])}))")
    return " UNION ALL ".join(parts)


SOURCE_DECLARED_CONSTRAINTS_SQL = declared_constraints_sql()
