"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records, columns, digits):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c], digits) for c in columns))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df, digits=6):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql, columns, digits=6):
    pdf = con.execute(sql).df()
    pdf.columns = list(columns) if len(pdf.columns) == len(columns) else pdf.columns
    recs = []
    for rec in pdf.to_dict("records"):
        recs.append({k: (None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v)
                     for k, v in rec.items()})
    return rows_of(recs, columns, digits)


def assert_same_rows(df, con, sql, digits=6):
    cols, got = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
