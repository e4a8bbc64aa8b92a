"""Compare a Spark result with a DuckDB query over the same Parquet tables and the recomputed star."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from tests.star import star_tables

TABLES = ("order_lines", "customer_master", "customer_updates", "product_master", "product_subcategories",
          "product_categories", "territories", "calendar_days", "landing_files")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, table in star_tables(source_dir).items():
        con.register(name, table)
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def rows_close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, con, sql, ordered=False, rel=1e-9):
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    cols = con.execute(sql).description
    want_names = [c[0] for c in cols]
    assert spark_df.columns == want_names, (spark_df.columns, want_names)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert rows_close(g, w, rel=rel), (g, w)
