"""Rows compared as multisets, whatever their order."""

import collections
import datetime as dt
import decimal
import math


def canon(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (decimal.Decimal, dt.datetime)):
        return value
    return value


def bag(rows):
    """Rows as a multiset of canonical tuples (order-free, copies counted)."""
    return collections.Counter(tuple(canon(v) for v in row) for row in rows)
