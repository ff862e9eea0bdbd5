"""Compare a Spark result with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

REL_TOL = 1e-9


_SPARK_OF_DUCKDB = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
    "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean", "DOUBLE[]": "array<double>",
}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [(d[0], _SPARK_OF_DUCKDB.get(str(d[1]), str(d[1]))) for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6) if isinstance(v, float) else v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, float) or isinstance(a, float) and isinstance(b, int):
        return math.isclose(a, b, rel_tol=REL_TOL)
    return a == b


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (as multisets); empty when equal."""
    cols, expected = duckdb_rows(folder, sql)
    problems = []
    spark_cols = [(f.name, f.dataType.simpleString()) for f in spark_df.schema.fields]
    if [(n.lower(), t) for n, t in cols] != [(n.lower(), t) for n, t in spark_cols]:
        problems.append(f"columns differ: spark {spark_cols} vs sql {cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(exp):
        problems.append(f"row count spark {len(got)} vs sql {len(exp)}")
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"spark {g!r}\n   sql {e!r}")
            if len(problems) >= limit:
                break
    return problems
