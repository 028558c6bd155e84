"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd

JSON_COLUMNS = {"value"}


def duck_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, dict):
        return json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return json.dumps([_norm(x) for x in seq])
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, json_cols: set[str]) -> list[tuple]:
    out = []
    for rec in df.to_dict("records"):
        row = []
        for c in df.columns:
            v = rec[c]
            if v is not None and not isinstance(v, (list, dict, tuple)) and getattr(v, "ndim", 0) == 0 \
                    and pd.isna(v) is True:
                v = None
            if c in json_cols and isinstance(v, str):
                try:
                    v = json.dumps(json.loads(v), sort_keys=True)
                except ValueError:
                    pass
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, json_cols: set[str] = frozenset()) -> tuple[list[str], list[tuple]]:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    pdf = pd.DataFrame(rows, columns=df.columns)
    return list(df.columns), _rows(pdf, set(json_cols))


def assert_same(spark_df, sql: str, root: str, json_cols: set[str] = frozenset(),
                ignore: set[str] = frozenset()) -> int:
    cols, got = spark_rows(spark_df.drop(*ignore), json_cols)
    expected_df = duck_frame(sql, root)
    expected_df = expected_df.drop(columns=[c for c in ignore if c in expected_df.columns])
    assert list(expected_df.columns) == cols, (list(expected_df.columns), cols)
    want = _rows(expected_df, set(json_cols))
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}")
    return len(got)
