"""Reference SQL (DuckDB dialect) for the governance and audit jobs, for the
default caller (role 'analyst') and row role ('ops_south')."""

from __future__ import annotations

from tierline.context import DEFAULT_NOW, DEFAULT_RUN_ID
from tierline.jobs.quality_sql import TRIPS_QUALITY_SCORE_SQL
from tierline.jobs.silver_sql import silver_cte

MASK_PII_COLUMNS_SQL = f"""{silver_cte()}
SELECT DriverCode, FirstName, LastName, '***MASKED***' AS Email, '***MASKED***' AS Phone,
       '***MASKED***' AS LicenseNumber, Status FROM silver_drivers
"""

FILTER_TRIPS_BY_ROLE_SQL = f"""{silver_cte()},
g AS (SELECT DISTINCT lower(trim(City)) AS c FROM row_policies WHERE role_name = 'ops_south')
SELECT t.TripCode, t.PickupLocationID, t.TotalAmount, t.trip_date
FROM silver_trips t LEFT JOIN silver_locations l ON t.PickupLocationID = l.LocationID
WHERE EXISTS (SELECT 1 FROM g WHERE g.c IS NULL) OR lower(trim(l.City)) IN (SELECT c FROM g WHERE c IS NOT NULL)
"""


def mask_by_classification_sql() -> str:
    cols = ["CustomerCode", "FirstName", "LastName", "Email", "Phone", "LoyaltyTier", "PreferredPaymentMethod"]
    sel = []
    for c in cols:
        needs = (f"(SELECT max(classification) FROM column_tags WHERE lower(table_name) = 'customers' "
                 f"AND lower(column_name) = lower('{c}'))")
        sel.append(f"CASE WHEN coalesce({needs}, 'Public') IN ('PII', 'Financial') THEN '***MASKED***' "
                   f"ELSE {c} END AS {c}")
    return f"{silver_cte()} SELECT {', '.join(sel)} FROM silver_customers"


MASK_BY_CLASSIFICATION_SQL = mask_by_classification_sql()

SKEWED_CUSTOMER_JOIN_SQL = f"""{silver_cte()}
SELECT t.TripCode, t.CustomerID, c.CustomerCode, c.LoyaltyTier, t.TotalAmount
FROM silver_trips t JOIN silver_customers c ON t.CustomerID = c.CustomerID
"""

RUN_TRACE_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_audit)
SELECT RunID, CAST(row_number() OVER (PARTITION BY RunID ORDER BY StartTime NULLS FIRST, PipelineName NULLS FIRST,
       SourceTable NULLS FIRST, TriggerType NULLS FIRST, EndTime NULLS FIRST, DurationSeconds NULLS FIRST,
       Status NULLS FIRST, RecordsRead NULLS FIRST, RecordsWritten NULLS FIRST, RecordsRejected NULLS FIRST,
       ErrorMessage NULLS FIRST, CreatedDate NULLS FIRST) AS INTEGER) AS event_seq,
       PipelineName, SourceTable, StartTime, EndTime, Status, DurationSeconds,
       CASE WHEN bool_or(Status = 'Failed') OVER (PARTITION BY RunID) THEN 'Failed'
            WHEN bool_or(Status = 'InProgress') OVER (PARTITION BY RunID) THEN 'InProgress' ELSE 'Succeeded' END
       AS run_status
FROM d
"""

CLASSIFY_ALERTS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM load_audit WHERE Status = 'Failed'),
runs AS (SELECT CASE WHEN PipelineName = 'daily_master' THEN 'PipelineFailure' ELSE 'JobFailure' END AS alertType,
                RunID AS runId, strftime(coalesce(EndTime, StartTime), '%Y-%m-%dT%H:%M:%S') AS timestamp,
                PipelineName AS pipelineName, ErrorMessage AS failureReason, CAST(NULL AS VARCHAR) AS qualityScore
         FROM f),
score AS ({TRIPS_QUALITY_SCORE_SQL}),
low AS (SELECT 'DataQualityWarning' AS alertType, '{DEFAULT_RUN_ID}' AS runId,
               '{DEFAULT_NOW:%Y-%m-%dT%H:%M:%S}' AS timestamp, 'quality_checks' AS pipelineName,
               CAST(NULL AS VARCHAR) AS failureReason, CAST(quality_score AS VARCHAR) AS qualityScore
        FROM score WHERE NOT passed),
a AS (SELECT * FROM runs UNION ALL SELECT * FROM low)
SELECT *, CASE WHEN alertType IN ('PipelineFailure', 'JobFailure') THEN 'critical' ELSE 'warning' END AS severity,
       CASE WHEN alertType IN ('PipelineFailure', 'JobFailure') THEN 'email_high+chat' ELSE 'email' END AS channel,
       '[' || CASE WHEN alertType IN ('PipelineFailure', 'JobFailure') THEN 'CRITICAL' ELSE 'WARNING' END || '] '
       || alertType || ': ' || pipelineName AS subject
FROM a
"""
