"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _text(v):
    if isinstance(v, float):
        return f"{v:.6g}"
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return str(v.date())
    return str(v)


def _key(row):
    return tuple((0, "") if v is None else (1, _text(v)) for v in row)


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6,
                     ordered: bool = False):
    columns = list(spark_df.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in expected.columns], (columns, list(expected.columns))
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    exp = rows_of(expected.rename(columns=dict(zip(expected.columns, columns))).to_dict("records"), columns)
    exp = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in exp]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, columns):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, g, e)
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, g, e)
            else:
                if isinstance(a, dt.date) and isinstance(b, dt.datetime):
                    b = b.date() if not isinstance(a, dt.datetime) else b
                assert a == b, (c, g, e)
