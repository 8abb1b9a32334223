"""Helpers for comparing a job's DataFrame with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math

import pandas as pd

from headway.sources.tables import ALL_TABLES, table_path


def duckdb_connection(data_dir: str):
    """A DuckDB connection with each table of ``data_dir`` as a view."""
    import duckdb
    import os
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def canonical_rows(rows) -> list[tuple]:
    """Rows as tuples of normalised values, sorted so order does not matter."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare a Spark result with expected-result SQL as multisets of rows."""
    got_cols = spark_df.columns
    got = canonical_rows([tuple(r) for r in spark_df.collect()])
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = canonical_rows(rel.fetchall())
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if got == want:
        return True, f"{len(got)} rows match"
    gs, ws = set(got), set(want)
    only_got = [r for r in got if r not in ws][:5]
    only_want = [r for r in want if r not in gs][:5]
    return False, (f"rows differ: spark {len(got)} vs sql {len(want)}; "
                   f"only in spark {only_got}; only in sql {only_want}")
