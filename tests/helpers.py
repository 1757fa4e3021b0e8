"""Comparison helpers for tests."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.7g}")
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def dict_rows(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def assert_same(actual: Counter, expected: Counter, limit: int = 5):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, f"missing {list(missing.items())[:limit]} extra {list(extra.items())[:limit]}"


def parsed_json(text):
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def assert_close_rows(df, expected: list[dict], keys: list[str], values: list[str], rel: float = 1e-9):
    """Compare rows by key, with floating-point values equal up to a relative tolerance."""
    got = {tuple(norm(r[k]) for k in keys): r for r in df.select(*keys, *values).collect()}
    want = {tuple(norm(r[k]) for k in keys): r for r in expected}
    assert set(got) == set(want), f"keys differ: {list(set(got) ^ set(want))[:5]}"
    for k, w in want.items():
        for v in values:
            a, b = got[k][v], w[v]
            if isinstance(b, float) and a is not None:
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (k, v, a, b)
            else:
                assert a == b, (k, v, a, b)
