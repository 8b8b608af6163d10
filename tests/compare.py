"""Compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import math
import numbers

import duckdb
import pandas as pd

TABLES = ("population_demography", "deaths_demography", "life_fertility_migration", "license_documents", "known_licenses")


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of `source_dir` as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _cell_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, numbers.Real) and not isinstance(v, bool):
        # An integer column with NULLs arrives as floats, so whole numbers look the same in both types; ids stay exact.
        return (1, str(int(v)) if math.isfinite(v) and abs(v) >= 1e9 and v == int(v) else f"{v:.6e}")
    return (1, str(v))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or (not isinstance(x, str) and pd.isna(x))) else x for x in rec))
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9, abs_: float = 1e-9):
    """Assert equal columns and equal rows, floats within tolerance, in any order."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    cols = list(got.columns)
    order = key or cols
    idx = [cols.index(c) for c in order]
    g = sorted(_rows(got, cols), key=lambda r: [_cell_key(r[i]) for i in idx])
    d = sorted(_rows(duck_df, cols), key=lambda r: [_cell_key(r[i]) for i in idx])
    assert len(g) == len(d), f"row counts differ: spark {len(g)} duckdb {len(d)}"
    bad = []
    for rg, rd in zip(g, d):
        if not all(_same(x, y, rel, abs_) for x, y in zip(rg, rd)):
            bad.append((rg, rd))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
