"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.round(6)
    cols = list(out.columns)
    return out.sort_values(cols, na_position="first").reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a, b = _normal(got), _normal(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            assert np.allclose(x.astype(float).fillna(-1e300), y.astype(float).fillna(-1e300), rtol=1e-9, atol=1e-6), c
        else:
            bad = (x.astype(str) != y.astype(str))
            assert not bad.any(), (c, a[bad].head(3).to_dict("records"), b[bad].head(3).to_dict("records"))
