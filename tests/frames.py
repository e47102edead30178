"""Comparing a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("mission", "fishstation", "catchsample", "individual", "taxon", "code_fix",
          "species_group", "stratum_area", "stratum_vertex", "layer_metadata",
          "cruise_manifest", "catalog_response")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if v.time() == datetime.time(0) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return _norm(float(v), digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def compare(spark_df, con, sql: str, digits: int = 9) -> tuple[bool, str]:
    """True when both sides hold the same rows (floats to ``digits`` significant digits)."""
    ref = con.execute(sql).fetchdf()
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in ref.columns]
    if missing or len(cols) != len(ref.columns):
        return False, f"columns differ: spark {cols} vs sql {list(ref.columns)}"
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    want = ref.to_dict("records")
    a, b = rows_of(got, cols, digits), rows_of(want, cols, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, (f"spark {len(a)} rows, sql {len(b)} rows; only in spark: {only_a}; "
                   f"only in sql: {only_b}")
