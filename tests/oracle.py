"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from rollwise.sources.tables import INPUT_TABLES


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9) -> None:
    """Equal as multisets of rows (floats compared with a relative tolerance)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    sort_idx = [cols.index(k) for k in (key or cols)]

    def sk(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in (r[i] for i in sort_idx))

    g.sort(key=sk)
    e.sort(key=sk)
    for rg, re in zip(g, e):
        for c, a, b in zip(cols, rg, re):
            assert _close(a, b, rel), f"column {c}: {a!r} != {b!r} in row {rg}"
