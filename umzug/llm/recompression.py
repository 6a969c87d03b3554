"""A grammar over a sequence that tells how far two places of it agree.

Recompression shortens the sequence level by level.  Blocks of one symbol
become a single symbol each; then all symbols are split at random into left
and right ones, and every left symbol followed by a right one becomes a pair.
Equal stretches are cut alike but for their ends, so two places are compared
by climbing up while both begin a symbol and descending to the first
difference: a few steps a level, instead of one for every word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Level:
    """``starts`` has the place below at which each symbol begins, and the end; ``above`` the symbol over each place."""

    symbols: np.ndarray  # of the level below
    starts: np.ndarray
    above: np.ndarray
    blocks: bool


class Grammar:
    """Built once over non-negative integers, then asked for any number of pairs of places."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        draw, free = np.random.RandomState(3), int(symbols.max(initial=0)) + 1
        while len(symbols) > 1:
            equal = symbols[1:] == symbols[:-1]
            blocks = bool(equal.any())
            while not blocks:
                left = draw.randint(0, 2, (4, free)).astype(bool)[:, symbols]
                pairs = np.concatenate([left[:, :-1] & ~left[:, 1:], ~left[:, :-1] & left[:, 1:]])
                equal = pairs[pairs.sum(1).argmax()]
                if equal.any():
                    break
            starts = np.flatnonzero(np.concatenate([[True], ~equal]))
            sizes = np.diff(starts, append=len(symbols))
            joined = sizes > 1
            below, symbols = symbols, symbols[starts].astype(np.int64)
            second = sizes[joined] if blocks else below[starts[joined] + 1]
            names, number = np.unique(symbols[joined] * (int(second.max()) + 1) + second, return_inverse=True)
            symbols[joined] = free + number
            above = np.cumsum(np.concatenate([[0], ~equal]), dtype=np.int32)
            self.levels.append(Level(below.astype(np.int32), np.append(starts, len(below)).astype(np.int32), above, blocks))
            # Symbols are numbered anew, so that the random split only has to cover those in use.
            used, symbols = np.unique(symbols, return_inverse=True)
            free = len(used)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols agree from places ``x`` and ``y`` on.

        The places of a pair differ, and the later one meets a symbol that
        the earlier one doesn't before the sequence ends.
        """
        begin, x, y = x, x.copy(), y.copy()
        reached, live = np.zeros(len(x), int), np.arange(len(x))
        for height, level in enumerate(self.levels):
            a, b = x[live], y[live]
            over_a, over_b = level.above[a], level.above[b]
            inside = (level.starts[over_a] != a) | (level.starts[over_b] != b)
            agree = inside & (level.symbols[a] == level.symbols[b])
            left_a, left_b = level.starts[over_a + 1] - a, level.starts[over_b + 1] - b
            step = np.where(agree, np.minimum(left_a, left_b), 0)
            a, b = a + step, b + step
            differ = (inside & ~agree) | (agree & (left_a != left_b))
            x[live], y[live] = a, b
            reached[live] = height
            live = live[~differ]
            if not len(live):
                break
            x[live], y[live] = level.above[x[live]], level.above[y[live]]
        for height in range(int(reached.max(initial=0)), 0, -1):
            level, at = self.levels[height - 1], np.flatnonzero(reached >= height)
            over_a, over_b = x[at], y[at]
            a, b = level.starts[over_a], level.starts[over_b]
            sizes = np.minimum(level.starts[over_a + 1] - a, level.starts[over_b + 1] - b) if level.blocks else 1
            step = np.where(level.symbols[a] == level.symbols[b], sizes, 0)
            x[at], y[at] = a + step, b + step
        return x - begin
