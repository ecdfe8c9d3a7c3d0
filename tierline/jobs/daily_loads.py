"""Consecutive daily loads: every run resumes from the watermarks that the run before it
stored, lands only newer source rows in Bronze and updates Silver from what landed.

Everything is stored by run, below one base folder: ``watermarks``, ``bronze/<table>``,
``newest/<table>`` (the newest raw version per key, valid or not, which is all that later
runs need of earlier ones) and ``silver/<table>``. Repeating a run reads what the run
before it left and replaces its own rows, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.context import RunContext
from tierline.jobs.common import Inputs
from tierline.operators.dedup import latest_per_key
from tierline.plans import silver
from tierline.plans.audit import audit_path, pipeline_audit_rows, write_audit, write_run
from tierline.session import new_work_dir
from tierline.sources import incremental as inc
from tierline.sources.schemas import SOURCE_DDL

RUN_TIMES = (dt.datetime(2025, 12, 15, 1), dt.datetime(2026, 2, 1, 1))
LOAD_COLUMNS = ("run_time timestamp_ntz, SourceTable string, low timestamp_ntz, high timestamp_ntz, "
                "rows_landed bigint, silver_rows bigint")
#: Sorts before every run, whose names start with their year.
FIRST_RUN = "0"

# The key under which each table's newest version is kept, and what turns these into Silver.
TABLES = {
    "locations": ("LocationID", lambda rows, ctx: silver.finish_locations(latest_per_key(rows, ["LocationCode"]), ctx)),
    "drivers": ("DriverCode", silver.finish_drivers),
    "customers": ("CustomerCode", silver.finish_customers),
    "trips": ("TripCode", silver.finish_trips),
    "payments": ("PaymentCode", silver.finish_payments),
}


def _store(df: DataFrame, path: str, run: str) -> DataFrame:
    """Replace one run's rows of a table stored by run, and read them back."""
    return write_run(df.withColumn("_run", F.lit(run)), path, "_run", run).filter(F.col("_run") == run).drop("_run")


def _read(spark: SparkSession, ddl: str, path: str, run: str) -> DataFrame:
    return spark.read.schema(f"{ddl}, _run string").parquet(path).filter(F.col("_run") == run).drop("_run")


def load_table(inp: Inputs, base: str, table: str, column: str, low: dt.datetime, upto: dt.datetime, run: str,
               last: str | None, ctx: RunContext) -> dict:
    """Land the rows changed in ``(low, upto]`` and bring the table's Silver up to date.

    A batch whose landed count differs from the extracted one is taken out of Bronze again,
    and Silver stays as the run before left it."""
    batch, seen = inc.counted(inc.incremental_extract(inp.raw(table), column, low, upto), f"extract_{table}")
    landed = _store(batch, f"{base}/bronze/{table}", run)
    rows, high = landed.agg(F.count(F.lit(1)), F.max(column)).first()
    extracted = seen.get.get("rows", 0)
    if rows != extracted:
        landed = _store(inp.raw(table).limit(0), f"{base}/bronze/{table}", run)
    key, finish = TABLES[table]
    if last is not None:
        landed = _read(inp.spark, SOURCE_DDL[table], f"{base}/newest/{table}", last).unionByName(landed)
    newest = _store(latest_per_key(landed, [key]), f"{base}/newest/{table}", run)
    stored = _store(finish(newest, ctx), f"{base}/silver/{table}", run)
    return {"extracted": extracted, "landed": rows, "high": high or low, "silver_rows": stored.count()}


def start_loads(inp: Inputs, base: str) -> None:
    """Fill Bronze and Silver with the rows up to each table's stored watermark."""
    marks = _store(inp.raw("watermarks"), f"{base}/watermarks", FIRST_RUN)
    for mark in marks.filter("IsActive").collect():
        if mark["SourceTable"].lower() in TABLES:
            load_table(inp, base, mark["SourceTable"].lower(), mark["WatermarkColumn"], dt.datetime.min,
                       mark["LastWatermarkValue"], FIRST_RUN, None, inp.ctx)


def daily_load(inp: Inputs, base: str, at: dt.datetime) -> list[tuple]:
    """One run at time ``at``: a row of ``LOAD_COLUMNS`` per active source table."""
    spark, run = inp.spark, at.strftime("%Y%m%d%H%M%S")
    ctx = RunContext(f"daily-{run}", at.date(), at)
    runs = spark.read.schema(f"{SOURCE_DDL['watermarks']}, _run string").parquet(f"{base}/watermarks")
    last = runs.filter(F.col("_run") < run).agg(F.max("_run")).first()[0]
    marks = _read(spark, SOURCE_DDL["watermarks"], f"{base}/watermarks", last)
    results, audit, advanced = [], [], []
    for mark in marks.filter("IsActive").collect():
        name, low = mark["SourceTable"], mark["LastWatermarkValue"]
        if name.lower() not in TABLES:
            continue
        start = dt.datetime.now()
        done = load_table(inp, base, name.lower(), mark["WatermarkColumn"], low, at, run, last, ctx)
        valid = done["landed"] == done["extracted"]
        if valid:
            advanced.append((name.lower(), done["high"]))
        results.append((at, name, low, done["high"] if valid else low, done["landed"] if valid else 0,
                        done["silver_rows"]))
        audit.append({"SourceTable": name, "StartTime": start, "EndTime": dt.datetime.now(),
                      "Status": "Succeeded" if valid else "Failed", "RecordsRead": done["extracted"],
                      "RecordsWritten": done["landed"] if valid else 0,
                      "ErrorMessage": None if valid else "BRONZE_ROWCOUNT_MISMATCH"})
    # Stored last: a run that broke off before this point is simply run again.
    maxima = spark.createDataFrame(advanced, "SourceTable string, _max timestamp_ntz")
    _store(inc.advance_watermarks(marks, maxima, ctx), f"{base}/watermarks", run)
    write_audit(pipeline_audit_rows(spark, ctx, audit), audit_path(spark, "pipeline_audit"), ["RunID"])
    return results


def consecutive_daily_loads(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                            run_times: Sequence[dt.datetime] = RUN_TIMES, base: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    if base is None:
        base = new_work_dir(spark, "daily_loads")
        start_loads(inp, base)
    return spark.createDataFrame([row for at in run_times for row in daily_load(inp, base, at)], LOAD_COLUMNS)
