"""Compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ["ontime_flights", "airport_master", "landing_lines", "route_requests"]
SQL_DIR = Path(__file__).resolve().parent.parent / "aeroplex" / "plans" / "sql"


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6)) if not math.isnan(v) else ("nan",)
    if v is None:
        return ("null",)
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat()[:19])
    return ("v", v)


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, rel_tol=1e-9):
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in expected_cols], (got_cols, expected_cols)
    got = sorted((tuple(r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(r) for r in expected_rows), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, e)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=1e-9), (g, e)
            elif hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                assert a.isoformat()[:19] == b.isoformat()[:19], (g, e)
            else:
                assert a == b, (g, e)
