"""Comparison helpers for tests."""

from __future__ import annotations

import contextlib
import datetime
import decimal
import glob
import os
import tempfile


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list[str]:
    """Order-insensitive multiset of rows."""
    return sorted(repr(tuple(norm(x) for x in r)) for r in rows)


def shuffled_bytes(since: float) -> int:
    """Size of the shuffle files that local sessions wrote since that time; older ones may vanish meanwhile."""
    total = 0
    for file in glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/*/shuffle_*.data"):
        with contextlib.suppress(FileNotFoundError):
            found = os.stat(file)
            total += found.st_size * (found.st_mtime >= since)
    return total
