"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f",)
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return v


def _floats(r):
    return tuple(v for v in r if isinstance(v, float) and not isinstance(v, bool))


def _group(rows):
    groups: dict = {}
    for r in rows:
        groups.setdefault(tuple(_canon(v) for v in r), []).append(_floats(r))
    return groups


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
            return False
    return True


def compare_rows(got_rows, want_rows):
    """(extra, missing) rows; non-float values compare exactly, floats within 1e-9."""
    got, want = _group(got_rows), _group(want_rows)
    extra, missing = [], []
    for key in set(got) | set(want):
        g = sorted(got.get(key, []))
        w = sorted(want.get(key, []))
        if len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)):
            continue
        cg = Counter(g)
        cw = Counter(w)
        if len(g) != len(w) or not cg or not cw:
            extra += [(key, f) for f in g[len(w):]] if len(g) > len(w) else []
            missing += [(key, f) for f in w[len(g):]] if len(w) > len(g) else []
            if len(g) == len(w):
                extra += [(key, f) for f in g]
                missing += [(key, f) for f in w]
        else:
            extra += [(key, f) for f in g]
            missing += [(key, f) for f in w]
    return extra, missing


def assert_matches(df, folder: str, sql: str, check_columns: bool = True) -> int:
    cols, expected = duckdb_result(folder, sql)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    extra, missing = compare_rows(got, expected)
    if extra or missing:
        raise AssertionError(f"rows differ: {len(extra)} extra, {len(missing)} missing of {len(got)} / "
                             f"{len(expected)}\nextra: {extra[:4]}\nmissing: {missing[:4]}")
    return len(got)
