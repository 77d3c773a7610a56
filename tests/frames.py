"""Helpers for comparing query results with result SQL run in DuckDB."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ["rating_lines", "movie_lines", "user_lines", "review_lines", "stopword_lines"]
PLANS_DIR = Path(__file__).resolve().parents[1] / "ratewise" / "plans"


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def result_sql(name: str) -> str:
    return (PLANS_DIR / f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets (floats compared to 9 decimals)."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return []
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows {len(a)} vs {len(b)}", f"only spark: {only_a}", f"only duckdb: {only_b}"]
