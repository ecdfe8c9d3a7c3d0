"""Cleansing operators: text standardisation, defaults, validity splits, repairs,
derived time fields and lineage stamps. Each is one projection or one filter, so
chains collapse into a single whole-stage-codegen span."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.context import RunContext

TEXT_STYLES = {
    "trim": lambda c: F.trim(c),
    "title": lambda c: F.trim(F.initcap(c)),
    "upper": lambda c: F.upper(F.trim(c)),
    "lower": lambda c: F.lower(F.trim(c)),
}


def standardize_text(df: DataFrame, styles: Mapping[str, str]) -> DataFrame:
    """Trim, then title, upper or lower case the named columns (one projection)."""
    return df.withColumns({c: TEXT_STYLES[s](F.col(c)) for c, s in styles.items()})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a constant; empty strings stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def validity(conditions: Mapping[str, Column]) -> Column:
    """All conditions hold; a NULL condition counts as failed."""
    ok = F.lit(True)
    for cond in conditions.values():
        ok = ok & F.coalesce(cond, F.lit(False))
    return ok


def split_valid(df: DataFrame, conditions: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected). Rejects carry ``_reject_reason``: the first failed condition."""
    ok = validity(conditions)
    reason = F.lit(None).cast("string")
    for name, cond in reversed(list(conditions.items())):
        reason = F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.filter(ok), df.filter(~ok).withColumn("_reject_reason", reason)


def repair_values(df: DataFrame, repairs: Mapping[str, Column]) -> DataFrame:
    """Replace values in place, keeping the column's type and the row."""
    types = dict(df.dtypes)
    return df.withColumns({c: expr.cast(types[c]) for c, expr in repairs.items()})


def derive_time_fields(df: DataFrame, start: str, end: str, fallback: str | None,
                       date_col: str = "trip_date", hour_col: str = "pickup_hour",
                       minutes_col: str = "TripDurationMinCalc") -> DataFrame:
    """Date and hour of ``start``; minutes from whole epoch seconds of ``end`` minus
    ``start``, else ``fallback`` when the end is NULL."""
    secs = F.unix_timestamp(F.col(end).cast("timestamp")) - F.unix_timestamp(F.col(start).cast("timestamp"))
    minutes = secs.cast("double") / 60.0
    if fallback:
        minutes = F.coalesce(minutes, F.col(fallback).cast("double"))
    return df.withColumns({
        date_col: F.to_date(F.col(start)),
        hour_col: F.hour(F.col(start)).cast("int"),
        minutes_col: minutes,
    })


def derive_total(df: DataFrame, parts: list[str], out: str = "TotalAmount", as_type: str = "decimal(12,2)") -> DataFrame:
    """Sum of the parts with NULL counted as 0."""
    total = F.lit(0)
    for p in parts:
        total = total + F.coalesce(F.col(p), F.lit(0))
    return df.withColumn(out, total.cast(as_type))


def stamp_lineage(df: DataFrame, ctx: RunContext, table: str) -> DataFrame:
    """The six Silver lineage columns."""
    return df.withColumns({
        "_source_system": F.lit(ctx.source_system),
        "_source_table": F.lit(table),
        "_ingestion_run_id": F.lit(ctx.run_id),
        "_load_date": F.lit(ctx.load_date_text),
        "_silver_processed_ts": F.lit(ctx.now).cast("timestamp_ntz"),
        "_is_current": F.lit(True),
    })


def stamp_gold(df: DataFrame, ctx: RunContext, processed_ts: bool = False) -> DataFrame:
    cols = {"_ingestion_run_id": F.lit(ctx.run_id)}
    if processed_ts:
        cols["_gold_processed_ts"] = F.lit(ctx.now).cast("timestamp_ntz")
    return df.withColumns(cols)
