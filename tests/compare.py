"""Row-set comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def rows_of_duckdb(rel, columns):
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, columns):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0][0]} vs {bad[0][1]} for {columns}"
