"""Comparison helpers for Spark results against pandas or DuckDB frames."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any() and isinstance(s.dropna().iloc[0], dt.date):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None, (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(v))
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    got, want = normalise(got), normalise(want)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(keys).reset_index(drop=True)
    want = want[got.columns].sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c], want[c])):
            if _missing(a) and _missing(b):
                continue
            if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
                assert not _missing(a) and not _missing(b), (c, i, a, b)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_), (c, i, a, b)
            else:
                assert a == b, (c, i, a, b)


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False
