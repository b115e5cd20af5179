"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb

TABLES = ("interactions", "agents", "csat_responses", "followup_links", "ticket_events")
SQL_DIR = Path(__file__).resolve().parent.parent / "supportlens" / "plans" / "sql"


def reference_sql(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (t for t in TABLES if Path(f"{tables_dir}/{t}.parquet").exists()):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare_rows(spark_cols, spark_rows, ref_cols, ref_rows, rel: float = 1e-9) -> list[str]:
    """Differences between two row sets (order-insensitive); empty when equal."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(ref_cols)}")
        return problems
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in ref_rows], key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"first differing row: {x} vs {y}")
            break
    return problems
