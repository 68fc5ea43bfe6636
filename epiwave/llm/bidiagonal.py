"""Singular values and right singular vectors of a square matrix by way of its bidiagonal form.

Reflections make the matrix upper bidiagonal. The quotient-difference algorithm with shifts, in its
differential form (dqds), finds the squared singular values without subtracting what it
added before, so small ones are as accurate as large ones. A twisted factorization of the shifted product then gives
each vector in a time proportional to its length.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalize(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of a square matrix, U B Vᵀ, by Householder reflections."""
    a, n = np.array(a, float), len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v, size = x.copy(), np.linalg.norm(x)
        v[0] += size if v[0] >= 0 else -size
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step of the quotient-difference algorithm, and its least pivot; None if the shift is too large."""
    d, new_q, new_e = q[0] - shift, [], []
    least = d
    for k in range(len(e)):
        if d < 0:
            return None
        pivot = d + e[k]
        ratio = q[k + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(e[k] * ratio)
        d = (d * ratio if pivot else q[k + 1]) - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling."""
    done: list[float] = []
    todo = [((np.square(diagonal)).tolist(), (np.square(upper)).tolist(), 0.0)]
    while todo:
        q, e, total = todo.pop()
        guess = 0.0
        while len(q) > 1:
            small = EPS * EPS
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= small * (total + min(q[k], q[k + 1]))), None)
            if cut == len(e) - 1:  # the last value has settled
                done.append(total + q.pop())
                e.pop()
                guess = 0.0
                continue
            if cut is not None:  # two independent parts
                todo.append((q[:cut + 1], e[:cut], total))
                q, e, guess = q[cut + 1:], e[cut + 1:], 0.0
                continue
            step = _transform(q, e, guess)
            while step is None:
                guess = guess / 4 if guess > EPS * (total + q[-1]) else 0.0
                step = _transform(q, e, guess)
            q, e, least = step
            total += guess
            # The least pivot is never below the smallest value; near the end it comes close from above.
            guess = max(0.0, least * (1 - 2 * (e[-1] / (q[-1] + e[-1]) if q[-1] + e[-1] else 0.0) ** 0.5)) if e[-1] < q[-1] else least / 4
        done.extend(total + x for x in q)
    return np.sort(np.array(done))[::-1]


@np.errstate(over="ignore")  # beside an entry near zero
def _twisted_vector(q: np.ndarray, link: np.ndarray, value: float) -> tuple[np.ndarray, float]:
    """The eigenvector of L diag(q) Lᵀ nearest to ``value``, and the correction of the value."""
    n, tiny = len(q), np.finfo(float).tiny
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = s[i] + q[i] or tiny
        down[i] = q[i] * link[i] / pivot
        s[i + 1] = down[i] * link[i] * s[i] - value
    p[-1] = q[-1] - value
    for i in reversed(range(n - 1)):
        pivot = q[i] * link[i] ** 2 + p[i + 1] or tiny
        ratio = q[i] / pivot
        up[i] = link[i] * ratio
        p[i] = p[i + 1] * ratio - value
    twist = s + p + value
    r = int(np.argmin(np.abs(np.where(np.isfinite(twist), twist, np.inf))))
    z = np.zeros(n)
    z[r] = 1.0
    for i in reversed(range(r)):
        z[i] = -down[i] * z[i + 1]
    for i in range(r, n - 1):
        z[i + 1] = -up[i] * z[i]
    size = z @ z
    return z / np.sqrt(size), twist[r] / size


def right_singular_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the ``count`` largest singular values, falling, and their right vectors as columns."""
    diagonal, upper, right = bidiagonalize(matrix)
    n, size = len(diagonal), max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not size:
        return np.zeros(min(n, count)), np.eye(n)[:, :count]
    # A vanishing entry makes the parts beside it independent: equal values of two parts then have vectors without a common entry.
    floor = EPS * size
    diagonal = np.where(np.abs(diagonal) > floor, diagonal, floor)
    ends = [0, *(np.flatnonzero(np.abs(upper) <= floor) + 1).tolist(), n]
    found = []
    for a, b in zip(ends, ends[1:], strict=False):
        d, u = diagonal[a:b], upper[a:b - 1]
        found += [(value, a, b) for value in squared_singular_values(d, u)]
    found = sorted(found, key=lambda x: (-x[0], x[1]))[:count]
    values, vectors = np.array([x[0] for x in found]), np.zeros((n, len(found)))
    for j, (value, a, b) in enumerate(found):
        q, link = diagonal[a:b] ** 2, upper[a:b - 1] / diagonal[a:b - 1]
        z, correction = _twisted_vector(q, link, value)
        if abs(correction) > 4 * EPS * value:
            z, _ = _twisted_vector(q, link, value + correction)
        vectors[a:b, j] = z
        close = np.flatnonzero(np.abs(values[:j] - value) <= 1e-6 * size ** 2)
        if len(close):
            vectors[:, j] = _apart(vectors[:, j], vectors[:, close], diagonal, upper, value, (a, b))
    return values, right @ vectors


def _apart(z: np.ndarray, others: np.ndarray, diagonal: np.ndarray, upper: np.ndarray, value: float, part: tuple[int, int]) -> np.ndarray:
    """The vector made orthogonal to those of nearly equal values; found anew by inverse iteration if little is left of it."""
    left = z - others @ (others.T @ z)
    if np.linalg.norm(left) > 0.5:
        left -= others @ (others.T @ left)
        return left / np.linalg.norm(left)
    a, b = part
    form = np.diag(diagonal[a:b]) + np.diag(upper[a:b - 1], 1)
    shifted = form.T @ form - (value - 4 * EPS * np.linalg.norm(form) ** 2) * np.eye(b - a)  # not quite singular
    rng, z = np.random.default_rng(0), np.zeros(len(z))
    z[a:b] = rng.standard_normal(b - a)
    for _ in range(4):
        for _ in range(2):
            z -= others @ (others.T @ z)
        z /= np.linalg.norm(z)
        z[a:b] = np.linalg.solve(shifted, z[a:b])
        z /= np.linalg.norm(z)
    for _ in range(2):
        z -= others @ (others.T @ z)
    return z / np.linalg.norm(z)
