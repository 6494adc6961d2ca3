"""Compare a Spark DataFrame with the DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

from revcycle.sources.raw import RAW_TABLES

EXTRA_TABLES = ("inbound_lines", "payments", "appeals")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in RAW_TABLES + EXTRA_TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sql: str, root: str, max_report: int = 5):
    """Return a list of problems (empty when the multisets of rows agree)."""
    ocols, orows = duckdb_rows(sql, root)
    problems = []
    if list(df.columns) != ocols:
        problems.append(f"columns differ: spark {df.columns} oracle {ocols}")
        return problems
    srows = [tuple(_norm(v) for v in r) for r in df.collect()]
    orows = [tuple(_norm(v) for v in r) for r in orows]
    s, o = Counter(srows), Counter(orows)
    if s != o:
        only_s = list((s - o).elements())[:max_report]
        only_o = list((o - s).elements())[:max_report]
        problems.append(f"rows differ: spark {len(srows)} oracle {len(orows)}; "
                        f"only spark {only_s}; only oracle {only_o}")
    return problems
