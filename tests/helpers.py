"""Result comparison that ignores row order and tolerates float rounding."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, context: str = "") -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"{context}: row {i} differs:\n  got      {x}\n  expected {y}"
