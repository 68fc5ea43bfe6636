"""Periodic runs in texts: stretches of words that repeat with a fixed period, such as stuck generators and copied rows.

A run of period q makes the words i and i + q equal along a diagonal, over at least q words. So it
has a pair of equal word sequences at distance q, and the longer the period, the longer the sequence
that is certain to be there. Sequences of that length are indexed for each range of periods, pairs of
occurrences in one text are looked up, and each pair is extended both ways as far as the
words agree. A table holds how far every lag is covered already, so a diagonal isn't
extended again from its next pair. Sequences are looked up at spaced positions only, which a long enough
diagonal cannot avoid; that keeps the pairs in proportion to the text even if it is one word repeated.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from epiwave.llm.batches import map_texts


def _ranks(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number for the sequence of that many words at every position; -1 if it occurs once only."""
    levels, width = [], 1
    where, key = np.arange(len(words)), words
    while len(where):
        _, number, count = np.unique(key, return_inverse=True, return_counts=True)
        again = count[number] > 1
        if not again.any():
            break
        level = np.full(len(words), -1, np.int32)
        level[where[again]] = number[again]
        levels.append(level)
        where = np.flatnonzero(level[:len(words) - width] >= 0)
        where = where[level[where + width] >= 0]
        key = level[where].astype(np.int64) * len(words) + level[where + width]
        width *= 2
    return levels


def _agreement(levels: list[np.ndarray], i: np.ndarray, lag: np.ndarray, back: bool) -> np.ndarray:
    """How many words from i on (or before i) equal those ``lag`` further on."""
    at, n = i.copy(), len(levels[0])
    for k in reversed(range(len(levels))):
        width = 1 << k
        left = at - width if back else at
        inside = (left >= 0) & (left + lag + width <= n)
        a = levels[k][np.where(inside, left, 0)]
        same = inside & (a >= 0) & (a == levels[k][np.where(inside, left + lag, 0)])
        at += np.where(same, -width if back else width, 0)
    return np.abs(at - i)


def _pairs(level: np.ndarray, step: int, low: int, high: int, most: int):
    """(position, lag) of equal sequences ``low`` to ``high`` - 1 apart, in the order of positions divisible by ``step``, in parts."""
    n = len(level)
    where = np.flatnonzero(level >= 0)
    keys = np.sort(level[where].astype(np.int64) * n + where)
    first = where[where % step == 0]
    base = level[first].astype(np.int64) * n
    begin = np.searchsorted(keys, base + np.minimum(first + low, n))
    count = np.searchsorted(keys, base + np.minimum(first + high, n)) - begin
    first, begin, count = (x[count > 0] for x in (first, begin, count))
    ends, a = np.cumsum(count), 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - count[a] + most, "right")))
        own = count[a:b]
        i = np.repeat(first[a:b], own)
        offset = np.arange(len(i)) - np.repeat(np.cumsum(own) - own, own)
        yield i, keys[np.repeat(begin[a:b], own) + offset] % n - i
        a = b


def runs_of_numbers(words: np.ndarray, least: int = 12, most: int = 1 << 18) -> np.ndarray:
    """Rows (start, length, period) of all maximal runs of ``least`` words and two periods or more, by start and period.

    Equal numbers are equal words; texts in one array need numbers of their own. ``most`` bounds the pairs extended at once.
    """
    levels, found = _ranks(words), [np.zeros((0, 3), np.int64)]
    low, high, certain = 1, 2 * -(-least // 2), -(-least // 2)
    while low < len(words):
        # A diagonal of ``certain`` words holds a whole sequence that starts at a multiple of step.
        k = int(certain * 2 // 3).bit_length() - 1 if certain > 1 else 0
        step = certain - (1 << k) + 1
        if k >= len(levels):
            break
        covered = np.zeros(high - low, np.int64)
        for i, lag in _pairs(levels[k], step, low, high, most):
            new = i >= covered[lag - low]
            i, lag = i[new], lag[new]
            end = i + _agreement(levels, i, lag, back=False)
            np.maximum.at(covered, lag - low, end)
            start = i - _agreement(levels, i, lag, back=True)
            long = (end - start >= lag) & (end - start + lag >= least)
            found.append(np.unique(np.stack([start, end - start + lag, lag], 1)[long], axis=0))
        low, high, certain = high, 2 * high, high
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period cover the same words.
    smallest = np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(1)] if len(runs) else np.zeros(0, bool)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _judge(texts: list[str | None], least: int) -> tuple[list, list]:
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
    rows = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(r) for r in rows], np.int64)
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    words = np.fromiter((numbers[w] for r in rows for w in r), np.int64, int(firsts[-1]))
    runs = runs_of_numbers(words + np.repeat(np.arange(len(rows)), sizes) * max(1, len(numbers)), least)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    text = np.searchsorted(firsts, runs[:, 0], "right") - 1
    runs[:, 0] -= firsts[text]
    cuts = np.searchsorted(text, np.arange(len(rows) + 1))
    found, collapsed = [], []
    for row, first, a, b in zip(rows, firsts.tolist(), cuts.tolist(), cuts[1:].tolist(), strict=False):
        found.append([{"start": s, "length": n, "period": p} for s, n, p in runs[a:b].tolist()])
        left = row if a == b else [w for w, k in zip(row, kept[first:first + len(row)].tolist(), strict=True) if k]
        collapsed.append(b" ".join(left).decode())
    return found, collapsed


def find_runs(docs: DataFrame, *, least: int = 12, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """Every text's periodic runs, and the text with one period left of each.

    Words lie between ASCII white space. A run is a stretch of at least ``least`` words and two of its smallest
    period that can't be extended; ``runs`` has start (word number from 0), length and period, by start and period.
    ``collapsed`` has the words that no run repeats, one space apart. Null and empty texts have
    no runs and an empty ``collapsed``. Repeated rows come back as often as they are there.
    """
    return map_texts(docs, lambda: lambda texts: _judge(texts, least),
                     "runs array<struct<start: long, length: long, period: long>>, collapsed string",
                     text_col=text_col, carry=carry, max_chars=1 << 22)
