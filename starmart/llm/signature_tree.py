"""Trees of bitmap signatures that find pairs of sets which may be similar.

A set's signature has one bit for the hash of each member. The entries of a tree
are ordered by size; a node holds the OR of the bitmaps below it, the range of
their sizes and their greatest slack (members beyond the bits they set). Two
trees are walked together: a pair of nodes is left out with all below it when even the greatest
overlap it allows is too small. The bounds are exact, so no similar pair is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 16


@dataclass
class Level:
    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    slack: np.ndarray


def build(size: np.ndarray, bits: np.ndarray) -> list[Level]:
    """Levels from the entries (in the order given, sorted by size) up to one root."""
    levels = [Level(bits, size, size, size - np.bitwise_count(bits).sum(1).astype(np.int64))]
    while len(levels[-1].least) > 1:
        below = levels[-1]
        first = np.arange(0, len(below.least), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, first), np.minimum.reduceat(below.least, first),
                            np.maximum.reduceat(below.most, first), np.maximum.reduceat(below.slack, first)))
    return levels


def may_match(x: Level, i: np.ndarray, y: Level, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether any sets below nodes i of x and j of y can reach ``percent`` of their union in common.

    No set has more members in common than it has on bits that both nodes hold, plus its slack.
    """
    shared = np.bitwise_count(x.bits[i] & y.bits[j]).sum(1).astype(np.int64)
    overlap = np.minimum(np.minimum(x.slack[i], y.slack[j]) + shared, np.minimum(x.most[i], y.most[j]))
    # overlap / (a + b - overlap) >= percent / 100, for the smallest a and b there are.
    return (100 + percent) * overlap >= percent * np.maximum(x.least[i] + y.least[j], np.maximum(
        x.least[i], y.least[j]) * (100 + percent) // 100)


def matches(x: list[Level], y: list[Level], percent: int, block: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Entries i of x and j of y that may match; with ``x is y``, each pair once."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    waiting = [(len(x) - 1, len(y) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        a, b, i, j = waiting.pop()
        if len(i) > block:
            half = len(i) // 2
            waiting += [(a, b, i[:half], j[:half]), (a, b, i[half:], j[half:])]
            continue
        good = may_match(x[a], i, y[b], j, percent)
        if x is y and a == b:
            good &= i < j if a == 0 else i <= j
        i, j = i[good], j[good]
        if not len(i):
            continue
        if a == 0 and b == 0:
            found.append((i, j))
            continue
        if a >= b:
            i, j = _children(i, j, len(x[a - 1].least))
            a -= 1
        if b > a or (x is y and b > a):
            j, i = _children(j, i, len(y[b - 1].least))
            b -= 1
        waiting.append((a, b, i, j))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _children(i: np.ndarray, j: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each child of i with the same j."""
    below = (i[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    there = below < count
    return below[there], np.repeat(j, FANOUT)[there]
