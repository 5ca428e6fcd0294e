"""Bin packing over a histogram of lengths, as a linear program over patterns.

A pattern says how many pieces of each length share one sequence. The fewest
sequences are a linear program with one variable per pattern. It is solved by
multiplicative weights: a length's weight falls as it gets covered, and each step
adds patterns of largest total weight, found by one knapsack dynamic program.
The solution is scaled so that no length is over-used and rounded down, to once at
least while pieces last; what is left over is solved again a few times, and the rest
is packed best-fit, like sequences together.

The work depends on the capacity and the logarithm of the counts, not on the
number of pieces.
"""

from __future__ import annotations

import numpy as np


def price(weights: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity`` the last length of the heaviest pattern that fits, or 0 to leave one token free.

    Weights stand by length (index 0 is length 1); a length may repeat.
    """
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for c in range(1, capacity + 1):
        n = min(c, len(weights))
        total = weights[:n] + value[c - n : c][::-1]
        best = total.argmax()
        if total[best] > value[c - 1]:
            value[c], last[c] = total[best], best + 1
        else:
            value[c] = value[c - 1]
    return last


def heaviest(last: list[int], room: int) -> list[int]:
    """The lengths of the heaviest pattern that fits ``room``, from the table of ``price``."""
    lengths = []
    while room > 0:
        if last[room]:
            lengths.append(last[room])
        room -= last[room] or 1
    return lengths


def _cover(counts: np.ndarray, capacity: int, steps: int, share: float = 0.25) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often to use each, covering no length more than once over.

    One pricing serves many patterns: every length still behind is joined by the
    heaviest lengths for the room it leaves, unless those have run ahead since.
    """
    size = np.arange(1, len(counts) + 1) / capacity
    have = np.flatnonzero(counts)
    covered = np.zeros(len(counts))
    used: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        level = covered[have].min()
        if level >= 1:
            break
        weights = np.full(len(counts), -1.0)
        ahead = covered[have] - level
        weights[have] = np.where(ahead < 1.9 * share, size[have] * np.exp(-8 * ahead), -1.0)
        last = price(weights, capacity).tolist()
        for i in have[covered[have] < level + share][::-1].tolist():
            pattern = sorted([i + 1, *heaviest(last, capacity - i - 1)])
            lengths, n = np.unique(pattern, return_counts=True)
            free = level + 2 * share - covered[lengths - 1]
            if covered[i] >= level + share or free.min() < 0.1 * share:
                continue
            times = (free * counts[lengths - 1] / n).min()
            covered[lengths - 1] += times * n / counts[lengths - 1]
            used[tuple(pattern)] = used.get(tuple(pattern), 0) + times
    scale = 1 / max(1.0, covered.max())
    return [(np.bincount(np.array(p) - 1, minlength=len(counts)), t * scale) for p, t in used.items()]


def pack_histogram(counts: np.ndarray, capacity: int, steps: int = 60, passes: int = 4) -> list[tuple[np.ndarray, int]]:
    """(pattern, times) pairs that use up ``counts`` exactly; counts[i] pieces have length i + 1."""
    left, plan = counts.astype(np.int64).copy(), []

    def use(pattern: np.ndarray, times: int) -> None:
        some = pattern > 0
        times = min(times, int((left[some] // pattern[some]).min()))
        if times > 0:
            left[some] -= pattern[some] * times
            plan.append((pattern, times))

    if len(left) == capacity and left[-1]:
        use(np.eye(1, capacity, capacity - 1, dtype=np.int64)[0], int(left[-1]))
    for _ in range(passes):
        if left.sum() <= 4 * capacity:
            break
        for pattern, times in _cover(left, capacity, steps):
            use(pattern, max(1, int(times)))
    return plan + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Pack the rest, longest first, each into the fullest sequence that has room; like sequences go together."""
    room: list[list[tuple[np.ndarray, int]]] = [[] for _ in range(capacity + 1)]  # (pattern, times) by free space
    room[capacity].append((np.zeros(len(left), np.int64), int(left.sum())))
    for i in np.flatnonzero(left)[::-1].tolist():
        n = int(left[i])
        while n:
            free = next(f for f in range(i + 1, capacity + 1) if room[f])
            pattern, times = room[free].pop()
            each = min(free // (i + 1), n)
            placed = min(times, n // each)
            if placed < times:
                room[free].append((pattern, times - placed))
            more = pattern.copy()
            more[i] += each
            room[free - each * (i + 1)].append((more, placed))
            n -= each * placed
    return [group for groups in room for group in groups if group[0].any()]
