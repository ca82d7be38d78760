"""Compare a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import math

import pandas as pd

TABLES = ("log_lines", "log_files", "ledger_entries", "stores", "forecast_requests")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x) if x is not None else "") for x in r)

    return sorted(out, key=key)


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """None when equal as multisets of rows (floats within ``rel``), else a description."""
    cols = list(spark_pdf.columns)
    if list(ref_pdf.columns) != cols:
        return f"columns differ: {cols} vs {list(ref_pdf.columns)}"
    if len(spark_pdf) != len(ref_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(ref_pdf)}"
    a, b = _rows(spark_pdf, cols), _rows(ref_pdf, cols)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return f"{c}: {ra} vs {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if abs(float(x) - float(y)) > rel * max(1.0, abs(float(x)), abs(float(y))):
                    return f"{c}: {ra} vs {rb}"
            elif x != y:
                return f"{c}: {ra} vs {rb}"
    return None
