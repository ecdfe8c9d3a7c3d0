"""Reference SQL (DuckDB dialect) for the ingestion jobs."""

from __future__ import annotations

from tierline.context import DEFAULT_NOW, DEFAULT_RUN_ID

NOW = f"TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}'"
_TABLES = ["locations", "drivers", "customers", "trips", "payments"]

INCREMENTAL_EXTRACT_SQL = """
WITH low AS (SELECT coalesce(max(LastWatermarkValue), TIMESTAMP '1900-01-01') AS lo FROM watermarks
             WHERE SourceTable = 'Trips'),
high AS (SELECT max(ModifiedDate) AS hi FROM trips)
SELECT t.* FROM trips t, low, high WHERE t.ModifiedDate > lo AND t.ModifiedDate <= hi
"""

SOURCE_RANGE_READ_SQL = "SELECT TripID, TripCode, ModifiedDate, loaddate FROM trips"

_MAXIMA = " UNION ALL ".join(
    f"SELECT '{t}' AS t, max(x.ModifiedDate) AS m FROM {t} x, watermarks w "
    f"WHERE lower(w.SourceTable) = '{t}' AND w.IsActive AND x.ModifiedDate > w.LastWatermarkValue" for t in _TABLES)

ADVANCE_WATERMARKS_SQL = f"""
WITH mx AS ({_MAXIMA})
SELECT w.SourceSystem, w.SourceSchema, w.SourceTable, w.WatermarkColumn,
       CASE WHEN w.IsActive AND mx.t IS NOT NULL AND mx.m IS NOT NULL THEN greatest(mx.m, w.LastWatermarkValue)
            ELSE w.LastWatermarkValue END AS LastWatermarkValue,
       CASE WHEN w.IsActive AND mx.t IS NOT NULL THEN '{DEFAULT_RUN_ID}' ELSE w.LastRunID END AS LastRunID,
       CASE WHEN w.IsActive AND mx.t IS NOT NULL THEN 'Succeeded' ELSE w.LastLoadStatus END AS LastLoadStatus,
       CASE WHEN w.IsActive AND mx.t IS NOT NULL THEN {NOW} ELSE w.LastUpdatedDate END AS LastUpdatedDate,
       w.IsActive
FROM watermarks w LEFT JOIN mx ON lower(w.SourceTable) = mx.t
"""

_EXTRACTS = " UNION ALL ".join(
    f"SELECT '{t}' AS t, count(x.ModifiedDate) AS n, max(x.ModifiedDate) AS m FROM watermarks w "
    f"LEFT JOIN {t} x ON x.ModifiedDate > w.LastWatermarkValue WHERE lower(w.SourceTable) = '{t}' AND w.IsActive"
    for t in _TABLES)

INGEST_INCREMENTAL_SOURCES_SQL = f"""
WITH e AS ({_EXTRACTS})
SELECT w.SourceTable, w.LastWatermarkValue AS low, e.m AS high, coalesce(e.n, 0) AS rows_extracted,
       CASE WHEN e.t IS NULL THEN 'Failed' ELSE 'Succeeded' END AS status
FROM watermarks w LEFT JOIN e ON lower(w.SourceTable) = e.t WHERE w.IsActive
"""

_KEYS = {"trips": "TripCode", "payments": "PaymentCode", "drivers": "DriverCode", "customers": "CustomerCode",
         "locations": "LocationCode"}

RECONCILE_BRONZE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, loaddate, count(*) AS source_rows, count(*) AS landed_rows, "
    f"count(*) FILTER (WHERE {k} IS NULL OR ModifiedDate IS NULL) AS null_required, "
    f"CASE WHEN count(*) FILTER (WHERE {k} IS NULL OR ModifiedDate IS NULL) > 0 THEN 'NULL_REQUIRED' ELSE 'OK' END "
    f"AS status FROM {t} GROUP BY loaddate" for t, k in _KEYS.items())

BACKFILL_TRIP_DATES_SQL = "SELECT TripID, TripCode, ModifiedDate, TotalAmount, loaddate FROM trips"


def _late(t: str, key: str, cols: str) -> str:
    return f"""
SELECT '{t}' AS table_name, loaddate, count(*) AS rows,
       count(*) FILTER (WHERE loaddate > CAST(ModifiedDate AS DATE) + INTERVAL 1 DAY) AS late_rows,
       count(*) FILTER (WHERE rn > 1) AS repeat_rows,
       count(*) FILTER (WHERE ModifiedDate < seen) AS stale_rows
FROM (SELECT *, row_number() OVER (PARTITION BY {cols} ORDER BY loaddate) AS rn,
             max(ModifiedDate) OVER (PARTITION BY {key} ORDER BY loaddate
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
      FROM {t})
GROUP BY loaddate"""


def late_arrivals_sql() -> str:
    from tierline.sources.schemas import column_names

    parts = []
    for t in ("trips", "payments", "drivers", "customers"):
        cols = ", ".join(c for c in column_names(t) if c != "loaddate")
        parts.append(_late(t, _KEYS[t], cols))
    return " UNION ALL ".join(parts)


LATE_ARRIVALS_BY_LOAD_SQL = late_arrivals_sql()
