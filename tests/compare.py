"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[list(cols)].astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, cols) -> None:
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)
