"""Comparison helpers for test results: rows as plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _cell(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return repr(sorted((k, _cell(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return repr(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return repr([_cell(x) for x in v])
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalise(records) -> list[tuple]:
    out = [tuple(_cell(v) for v in rec) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual_df, expected_cursor) -> None:
    """Compare a Spark DataFrame with an executed DuckDB query (columns and rows, any order)."""
    expected_cols = [d[0] for d in expected_cursor.description]
    assert actual_df.columns == expected_cols
    a = normalise(actual_df.collect())
    b = normalise(expected_cursor.fetchall())
    assert len(a) == len(b)
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
