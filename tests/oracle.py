"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

from ledgerline.sources.schemas import TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "ledgerline" / "plans" / "sql"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(records: list[tuple]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, sql: str, data_dir: str, tol: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    got = _rows([tuple(r) for r in spark_df.collect()])
    res = duck(data_dir).sql(sql)
    want = _rows(res.fetchall())
    problems = []
    if list(spark_df.columns) != list(res.columns):
        problems.append(f"columns differ: {spark_df.columns} vs {res.columns}")
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_close(a, b, tol) for a, b in zip(g, w)):
            problems.append(f"first difference at sorted row {i}: {g} vs {w}")
            break
    return problems
