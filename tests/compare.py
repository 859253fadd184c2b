"""Comparing a Spark result with an expected table, independent of row order."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normal(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray):
        return _normal(v.item()) if v.ndim == 0 else tuple(_normal(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-7, abs_tol: float = 1e-9) -> None:
    columns = columns or list(want.columns)
    assert set(columns) <= set(got.columns), f"missing columns {set(columns) - set(got.columns)}"
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    a = sorted((tuple(_normal(v) for v in r) for r in got[columns].itertuples(index=False)), key=_key)
    b = sorted((tuple(_normal(v) for v in r) for r in want[columns].itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        for name, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{name}: {x} != {y} in {ra} vs {rb}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{name}: {x} != {y} in {ra} vs {rb}"
            else:
                assert x == y, f"{name}: {x!r} != {y!r} in {ra} vs {rb}"
