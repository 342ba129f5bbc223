"""Run a Spark job and its DuckDB reference SQL over the same tables and compare the rows."""

from __future__ import annotations

import datetime
import math

import duckdb

ASSAY_TABLES = ("assay_plates", "plate_layouts", "plate_reads", "analysis_results",
                "multiplex_results")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ASSAY_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{tables_dir.rstrip('/')}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff(spark_rows: list, duck: list, rel: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between two row multisets, matched after sorting; empty when they agree."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count spark={len(a)} sql={len(b)}")
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            out.append(f"spark={x}\n  sql={y}")
            if len(out) >= show:
                break
    return out


def compare(spark, job, sql: str, tables_dir: str, rel: float = 1e-9) -> list[str]:
    df = job(spark, tables_dir)
    cols, duck = duck_rows(sql, tables_dir)
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return [f"columns spark={df.columns} sql={cols}"]
    return diff([tuple(r) for r in df.collect()], duck, rel)
