"""API-style selectors: lists of single values and inclusive ranges, as predicates.

A selector list such as ``[201401, (201410, 201420)]`` matches a value equal to
any single item or inside any range; a reversed range is swapped. Items are
OR-ed within a column and the resulting predicates are AND-ed across columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_range(text: str) -> tuple[int, int] | None:
    """``201401-201420`` as two whole numbers of equal length; dates and other names are no ranges."""
    parts = text.split("-")
    if len(parts) == 2 and all(p.isdigit() for p in parts) and len(parts[0]) == len(parts[1]) >= 6:
        return int(parts[0]), int(parts[1])
    return None


def _normalize(items, text_ranges: bool) -> tuple[list, list[tuple]]:
    if isinstance(items, (str, int, float, dt.date, dict)):
        items = [items]
    values, ranges = [], []
    for item in items:
        if isinstance(item, dict):
            item = item["from"], item["to"]
        elif isinstance(item, str) and text_ranges:
            item = _as_range(item) or item
        if isinstance(item, (tuple, list)) and len(item) == 2:
            ranges.append(tuple(sorted(item)))
        else:
            values.append(item)
    return values, ranges


def matches(column, items: Iterable | None, text_ranges: bool = False) -> Column:
    """Predicate: the column equals a listed value or lies in a listed range.

    Ranges are pairs. With ``text_ranges``, for columns of weeks or dates held as whole numbers, text
    such as ``201401-201420`` is one too; otherwise text is a value as it stands, whatever it looks like.
    ``None`` means no restriction (always true); an empty list matches nothing.
    """
    c = F.col(column) if isinstance(column, str) else column
    if items is None:
        return F.lit(True)
    values, ranges = _normalize(items, text_ranges)
    preds = []
    if values:
        preds.append(c.isin(*values))
    preds.extend(c.between(lo, hi) for lo, hi in ranges)
    if not preds:
        return F.lit(False)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return out


def outside_ranges(column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Predicate: the column lies in none of the inclusive ranges."""
    c = F.col(column) if isinstance(column, str) else column
    out = F.lit(True)
    for lo, hi in ranges:
        if lo > hi:
            lo, hi = hi, lo
        out = out & ~c.between(lo, hi)
    return out


def in_range(column, lo=None, hi=None) -> Column:
    """Inclusive range with optional ends."""
    c = F.col(column) if isinstance(column, str) else column
    out = F.lit(True)
    if lo is not None:
        out = out & (c >= lo)
    if hi is not None:
        out = out & (c <= hi)
    return out


def date_slice(column, start=None, end=None, closed: str = "both") -> Column:
    """Date or time range with optional ends; ``closed`` is 'both', 'right' ((s, e]) or 'left' ([s, e))."""
    c = F.col(column) if isinstance(column, str) else column
    if closed not in ("both", "right", "left"):
        raise ValueError("closed must be 'both', 'right' or 'left'")
    out = F.lit(True)
    if start is not None:
        out = out & ((c > F.lit(start)) if closed == "right" else (c >= F.lit(start)))
    if end is not None:
        out = out & ((c < F.lit(end)) if closed == "left" else (c <= F.lit(end)))
    return out


def split_flags(column, train: tuple, test: tuple) -> list[Column]:
    """Training and test membership of a week, as two Boolean columns (inclusive ranges, may overlap)."""
    c = F.col(column) if isinstance(column, str) else column
    return [c.between(*train).alias("in_train"), c.between(*test).alias("in_test")]
