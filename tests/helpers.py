"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict


def normal(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _split(row):
    row = tuple(normal(v) for v in row)
    exact = tuple(None if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
            return False
    return len(a) == len(b)


def _key(t):
    return tuple((math.isnan(x), 0.0 if math.isnan(x) else x) for x in t)


def assert_same_rows(actual, expected, columns=None, expected_columns=None):
    """Same multiset of rows; doubles compared with a relative tolerance of 1e-9."""
    if columns is not None and expected_columns is not None:
        assert list(columns) == list(expected_columns)
    groups_a, groups_e = defaultdict(list), defaultdict(list)
    for r in actual:
        k, f = _split(r)
        groups_a[k].append(f)
    for r in expected:
        k, f = _split(r)
        groups_e[k].append(f)
    missing = [k for k in groups_e if len(groups_e[k]) != len(groups_a.get(k, []))]
    extra = [k for k in groups_a if k not in groups_e]
    assert not missing and not extra, f"row count differs for {missing[:3]}; unexpected {extra[:3]}"
    for k, fe in groups_e.items():
        fa = sorted(groups_a[k], key=_key)
        fe = sorted(fe, key=_key)
        bad = [(x, y) for x, y in zip(fa, fe) if not _close(x, y)]
        assert not bad, f"values differ for {k}: {bad[:3]}"
    assert sum(map(len, groups_a.values())) == sum(map(len, groups_e.values()))
