"""Reference SQL (DuckDB dialect) for the trips version history and table upkeep:
the state at each load date computed by brute force over the raw rows."""

from __future__ import annotations

from tierline.context import DEFAULT_NOW
from tierline.jobs.silver_sql import SILVER_TRIPS_SQL, _newest_first
from tierline.sources.schemas import column_names

_COMPARE = [c for c in column_names("trips") if c != "loaddate"]
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _COMPARE)

HISTORY_CTE = f"""
WITH versions AS (SELECT loaddate AS d, row_number() OVER (ORDER BY loaddate) AS _version,
                         CAST(loaddate AS TIMESTAMP) + INTERVAL 1 HOUR AS _commit_ts
                  FROM (SELECT DISTINCT loaddate FROM trips)),
loads AS (SELECT DISTINCT TripCode AS k, loaddate AS d FROM trips),
st AS (SELECT l.d, t.*, row_number() OVER (PARTITION BY l.k, l.d ORDER BY {_newest_first('trips')}) AS rn
       FROM loads l JOIN trips t ON t.TripCode = l.k AND t.loaddate <= l.d),
s AS (SELECT * EXCLUDE (rn) FROM st WHERE rn = 1),
c AS (SELECT *, lag(d) OVER w IS NULL AS first, ({_CHANGED}) AS changed FROM s
      WINDOW w AS (PARTITION BY TripCode ORDER BY d)),
history AS (SELECT c.* EXCLUDE (d, first, changed), CAST(v._version AS BIGINT) AS _version, v._commit_ts,
                   CASE WHEN first THEN 'I' ELSE 'U' END AS _op
            FROM c JOIN versions v ON c.d = v.d WHERE first OR changed)"""

TRIP_VERSION_HISTORY_BUILD_SQL = (f"{HISTORY_CTE} SELECT TripCode, TripID, ModifiedDate, TotalAmount, TripStatus, "
                                  f"loaddate, _version, _commit_ts, _op FROM history")

TRIP_TABLE_HISTORY_SQL = f"""{HISTORY_CTE}
SELECT CAST(v._version AS BIGINT) AS _version, v._commit_ts, 'WRITE' AS operation,
       count(h._op) FILTER (WHERE h._op = 'I') AS rows_inserted, count(h._op) FILTER (WHERE h._op = 'U') AS rows_updated,
       count(h._op) FILTER (WHERE h._op = 'D') AS rows_deleted
FROM versions v LEFT JOIN history h ON h._version = v._version GROUP BY v._version, v._commit_ts
"""


def as_of_sql(version_filter: str) -> str:
    return f"""{HISTORY_CTE}
SELECT TripCode, TripID, ModifiedDate, TotalAmount, TripStatus, loaddate FROM (
  SELECT *, row_number() OVER (PARTITION BY TripCode ORDER BY _version DESC) AS rn FROM history
  WHERE {version_filter}) WHERE rn = 1 AND _op <> 'D'
"""


TRIPS_AS_OF_VERSION_SQL = as_of_sql("_version <= 365")
TRIPS_AS_OF_TIME_SQL = as_of_sql("_commit_ts <= TIMESTAMP '2025-01-01 00:00:00'")
CLONE_TRIPS_SNAPSHOT_SQL = TRIPS_AS_OF_VERSION_SQL

EXPIRE_TRIP_HISTORY_SQL = f"""{HISTORY_CTE}
SELECT TripCode, _version, _commit_ts, _op, TotalAmount FROM history
WHERE _commit_ts > TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}' - INTERVAL 168 HOUR
UNION ALL
SELECT TripCode, _version, _commit_ts, _op, TotalAmount FROM (
  SELECT *, row_number() OVER (PARTITION BY TripCode ORDER BY _version DESC) AS rn FROM history
  WHERE _commit_ts <= TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}' - INTERVAL 168 HOUR) WHERE rn = 1
"""

COMPACT_TRIP_FILES_SQL = f"SELECT TripCode, trip_date, TotalAmount, ModifiedDate FROM ({SILVER_TRIPS_SQL})"
CLUSTER_TRIPS_BY_DRIVER_DATE_SQL = f"SELECT TripCode, DriverID, trip_date, TotalAmount FROM ({SILVER_TRIPS_SQL})"

_VALUES = ["TripID", "ModifiedDate", "TotalAmount", "TripStatus"]
_PICKED = ", ".join(f"CASE WHEN o.TripCode IS NULL THEN n.{c} ELSE o.{c} END AS {c}" for c in _VALUES)
_DIFFERS = " OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _COMPARE)

TRIP_HISTORY_LIFECYCLE_SQL = f"""{HISTORY_CTE},
p AS (SELECT max(_version) AS v, greatest(1, max(_version) - 3) AS r, max(_commit_ts) + INTERVAL 24 HOUR AS at FROM versions),
n AS (SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY TripCode ORDER BY _version DESC) = 1),
o AS (SELECT * FROM history WHERE _version <= (SELECT r FROM p)
      QUALIFY row_number() OVER (PARTITION BY TripCode ORDER BY _version DESC) = 1),
restored AS (SELECT coalesce(o.TripCode, n.TripCode) AS TripCode, {_PICKED}, p.v + 1 AS _version, p.at AS _commit_ts,
                    CASE WHEN n.TripCode IS NULL THEN 'I' WHEN o.TripCode IS NULL THEN 'D' ELSE 'U' END AS _op
             FROM n FULL JOIN o ON n.TripCode = o.TripCode CROSS JOIN p
             WHERE n.TripCode IS NULL OR o.TripCode IS NULL OR {_DIFFERS}),
every AS (SELECT TripCode, {', '.join(_VALUES)}, _version, _commit_ts, _op FROM history UNION ALL SELECT * FROM restored)
SELECT TripCode, {', '.join(_VALUES)}, CAST(_version AS BIGINT) AS _version, _commit_ts, _op
FROM (SELECT every.*, _commit_ts > p.at - INTERVAL 168 HOUR AS recent FROM every CROSS JOIN p)
QUALIFY recent OR row_number() OVER (PARTITION BY TripCode, recent ORDER BY _version DESC) = 1
"""
