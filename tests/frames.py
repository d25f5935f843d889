"""Helpers to compare a Spark result with an expected pandas frame, ignoring row order."""

import numpy as np
import pandas as pd


def _is_real(s: pd.Series) -> bool:
    return s.dtype.kind == "f" and not (s.dropna() % 1 == 0).all()


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Whole numbers as text, times as UTC text, reals kept; rows in a fixed order."""
    out = pd.DataFrame(index=df.index)
    sort_cols = []
    for c in df.columns:
        s = df[c]
        if _is_real(s):
            out[c] = s.astype("float64")
            out["_k_" + c] = s.round(4).astype(str)
            sort_cols.append("_k_" + c)
            continue
        if s.dtype.kind == "f":
            s = s.astype("Int64")
        elif str(s.dtype).startswith("datetime"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]")
        out[c] = s.astype(str).replace({"<NA>": "None", "NaT": "None", "nan": "None"})
        sort_cols.insert(0, c)
    return out.sort_values(sort_cols).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a, e = canonical(actual), canonical(expected)
    for c in actual.columns:
        if a[c].dtype.kind == "f" or e[c].dtype.kind == "f":
            x, y = a[c].astype("float64").to_numpy(), e[c].astype("float64").to_numpy()
            assert np.allclose(x, y, rtol=1e-9, atol=1e-6, equal_nan=True), c
        else:
            assert a[c].tolist() == e[c].tolist(), c
