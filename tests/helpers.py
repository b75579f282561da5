"""Comparison helpers: rows as order-insensitive multisets of plain Python values."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

EPOCH_2024 = 1_704_067_200_000  # fixture times are offsets from 2024-01-01 UTC, in ms


def ms(offset: int) -> dt.datetime:
    """A fixture time: ``offset`` milliseconds after 2024-01-01 UTC, as the naive UTC value
    PySpark returns when the process runs in UTC."""
    return dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=offset)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(norm(tuple(r)) for r in rows)
