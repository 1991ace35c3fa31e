"""Leading singular values and right singular vectors of a small matrix.

Householder reflections make the matrix bidiagonal. The dqds transform finds
its singular values to high relative accuracy, and a twisted factorisation at
each value gives the vector without accumulating rotations.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps

#: Values closer than this share get their vectors orthogonalised explicitly.
CLOSE = 1e-3

#: Squared values below this share of the largest are rounding errors.
NOISE = 1e-26


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection moves ``x`` onto its first axis (or zeros)."""
    v = x.astype(float)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    norm = np.linalg.norm(v)
    return v / norm if norm else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and superdiagonal of a square matrix reduced from both sides,
    and the reflections applied from the right."""
    a, rights = np.array(matrix, float), []
    for k in range(len(a)):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < len(a):
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            rights.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), rights


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform; nothing if the shift exceeds the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, step in enumerate(e):
        if d < 0 or d + step <= 0:
            return None
        new_q.append(d + step)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(step * ratio)
        d = d * ratio - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, largest first."""
    top = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not top:
        return np.zeros(len(diagonal))
    # A tiny floor keeps every quotient defined; it is far below rounding.
    q = np.maximum((diagonal / top) ** 2, 1e-60).tolist()
    parts, found = [(q, ((above / top) ** 2).tolist(), 0.0)], []
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = next((i for i in range(len(e) - 1, -1, -1)
                          if e[i] <= EPS ** 2 * (moved + min(q[i], q[i + 1]))), None)
            if small == len(e) - 1:
                found.append(moved + q.pop())
                e.pop()
                continue
            if small is not None:
                parts.append((q[:small + 1], e[:small], moved))
                q, e = q[small + 1:], e[small + 1:]
                continue
            # The smallest value of the last two rows guesses the next one.
            a, b, off = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            half = (a + b) / 2
            guess = max(a * b - off, 0.0) / (half + np.sqrt(max(half * half - a * b + off, 0.0)))
            for shift in (guess * (1 - 4 * EPS), guess * 0.9, guess / 4, 0.0):
                if (made := _step(q, e, shift)) is not None:
                    break
            (q, e), moved = made, moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1] * top ** 2


class Twisted:
    """Factors of LDL' - value from both ends, joined where they fit best.
    No pivot is smaller than the share ``least`` of the largest entry."""

    def __init__(self, d: np.ndarray, low: np.ndarray, value: float, least: float):
        n, tiny = len(d), least * max(d.max(), value, 1e-300)
        safe = lambda x: x if abs(x) > tiny else tiny
        down, left, s = np.zeros(n), np.zeros(n - 1), np.full(n, -value)
        for i in range(n - 1):
            down[i] = safe(s[i] + d[i])
            left[i] = d[i] * low[i] / down[i]
            s[i + 1] = left[i] * low[i] * s[i] - value
        up, right, p = np.zeros(n), np.zeros(n - 1), np.full(n, d[-1] - value)
        for i in range(n - 2, -1, -1):
            up[i + 1] = safe(d[i] * low[i] ** 2 + p[i + 1])
            right[i] = low[i] * d[i] / up[i + 1]
            p[i] = p[i + 1] * d[i] / up[i + 1] - value
        joint = s + p + value
        self.at, self.left, self.right = int(np.abs(joint).argmin()), left, right
        self.pivots = np.concatenate([down[:self.at], [safe(joint[self.at])], up[self.at + 1:]])

    def solve(self, x: np.ndarray) -> np.ndarray:
        z, k, n = x.copy(), self.at, len(x)
        for i in range(k):
            z[i + 1] -= self.left[i] * z[i]
        for i in range(n - 1, k, -1):
            z[i - 1] -= self.right[i - 1] * z[i]
        z /= self.pivots
        for i in range(k - 1, -1, -1):
            z[i] -= self.left[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] -= self.right[i] * z[i]
        return z / np.linalg.norm(z)


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values of a square matrix, and
    their right singular vectors as columns."""
    diagonal, above, rights = bidiagonal(matrix)
    values = squared_values(diagonal, above)[:most]
    top = np.abs(diagonal).max(initial=0) or 1.0
    diagonal = np.where(np.abs(diagonal) < 1e-30 * top, 1e-30 * top, diagonal)
    random, vectors = np.random.default_rng(1), np.zeros((len(diagonal), len(values)))
    for i, value in enumerate(values):
        near = vectors[:, :i][:, values[:i] - value <= CLOSE * values[:i] + NOISE * values[0]]
        factors = Twisted(diagonal ** 2, above / diagonal[:-1], value, EPS if near.size else EPS ** 2)
        z = factors.solve(np.eye(len(diagonal))[factors.at])
        if near.size:
            z = random.standard_normal(len(diagonal))
            for step in range(12):
                z = factors.solve(z) if step % 3 == 0 else z - near @ (near.T @ z)
                z /= np.linalg.norm(z)
        vectors[:, i] = z
    for k in range(len(rights) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(rights[k], rights[k] @ vectors[k + 1:])
    return values, vectors
