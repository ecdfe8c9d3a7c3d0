"""Laws of consecutive daily loads, and the source checks and deletions around them."""

from pyspark.sql import functions as F

from oracle import assert_matches
from tierline.jobs import daily_loads, quality, quality_sql
from tierline.jobs.common import Inputs
from tierline.plans import silver
from tierline.session import new_work_dir

CLEANSE = {"locations": silver.cleanse_locations, "drivers": silver.cleanse_drivers,
           "customers": silver.cleanse_customers, "trips": silver.cleanse_trips, "payments": silver.cleanse_payments}


def test_loads_resume_and_silver_equals_full_cleansing(spark, odd):
    inp = Inputs(spark, odd)
    base = new_work_dir(spark, "loads_test")
    daily_loads.start_loads(inp, base)
    rows = daily_loads.consecutive_daily_loads(spark, odd, base=base).collect()
    marks = {r.SourceTable: r.LastWatermarkValue for r in inp.raw("watermarks").collect()}
    for r in rows:
        table = r.SourceTable.lower()
        raw = inp.raw(table)
        assert r.low == marks[r.SourceTable]
        assert r.rows_landed == raw.filter((F.col("ModifiedDate") > F.lit(r.low)) & (F.col("ModifiedDate") <= F.lit(r.run_time))).count()
        marks[r.SourceTable] = r.high
        want = CLEANSE[table](raw.filter(F.col("ModifiedDate") <= F.lit(r.high)), inp.ctx)
        columns = [c for c in want.columns if not c.startswith("_")]
        run = r.run_time.strftime("%Y%m%d%H%M%S")
        got = spark.read.parquet(f"{base}/silver/{table}/_run={run}").select(columns)
        assert got.count() == r.silver_rows
        assert got.exceptAll(want.select(columns)).isEmpty() and want.select(columns).exceptAll(got).isEmpty()
    again = daily_loads.consecutive_daily_loads(spark, odd, run_times=daily_loads.RUN_TIMES[1:], base=base).collect()
    assert again == [r for r in rows if r.run_time == daily_loads.RUN_TIMES[1]]


def test_declared_constraints(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(quality.source_declared_constraints(spark, folder), folder, quality_sql.SOURCE_DECLARED_CONSTRAINTS_SQL)
