"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row if not isinstance(v, float))


def same_rows(spark_rows, sql_rows, rel=1e-9, abs_=1e-12) -> tuple[bool, str]:
    """Multiset equality with a float tolerance; returns (ok, first difference)."""
    if len(spark_rows) != len(sql_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in sql_rows), key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"column counts differ: {x} vs {y}"
        for u, v in zip(x, y):
            u, v = _norm(u), _norm(v)
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"{x} vs {y}"
            elif u != v and str(u) != str(v):
                return False, f"{x} vs {y}"
    return True, ""
