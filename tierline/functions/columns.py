"""Column expressions shared by the operators.

All of them are compositions of built-in Spark functions, so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, scale: int, as_type: str | None = None) -> Column:
    """Round half away from zero (Spark's ``round``), optionally casting the result."""
    out = F.round(_col(c), scale)
    return out.cast(as_type) if as_type else out


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def word_capitalize(c: str | Column) -> Column:
    """First letter of each space-separated word upper case, the rest lower case."""
    return F.initcap(_col(c))


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space; a NULL part is skipped."""
    return F.concat_ws(" ", _col(first), _col(last))


def date_key(d: str | Column) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def null_safe_differs(cols: Iterable[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between two aliased sides; two NULLs are equal."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def interleave_bits(cols: list[Column], bits: int = 16) -> Column:
    """Morton (Z-order) code of non-negative integer columns, ``bits`` bits each.

    Bit ``i`` of column ``j`` lands at position ``i * len(cols) + j`` of the result,
    so rows close in every column get close codes.
    """
    n = len(cols)
    if n * bits > 63:
        raise ValueError("interleaved code must fit in 63 bits")
    code = F.lit(0).cast("long")
    for i in range(bits):
        for j, c in enumerate(cols):
            bit = F.shiftright(c.cast("long"), i).bitwiseAND(F.lit(1))
            code = code.bitwiseOR(F.shiftleft(bit, i * n + j))
    return code
