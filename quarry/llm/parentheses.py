"""A tree written as balanced parentheses, with blocks of least excess to search it."""

from __future__ import annotations

import numpy as np

BLOCK = 32
_FAR = np.iinfo(np.int32).max


class Parentheses:
    """``steps`` holds 1 for each opening parenthesis and -1 for each closing one.

    The excess is how many are open after a step. The least excess of every
    block, then of every two blocks and so on, leads to the first step at which
    the excess has fallen below a level, without reading the steps between.
    """

    def __init__(self, steps: np.ndarray):
        self.opens = np.flatnonzero(steps > 0)
        self._excess = np.cumsum(steps, dtype=np.int32)
        level = np.full(-(-len(steps) // BLOCK) * BLOCK, _FAR, np.int32)
        level[:len(steps)] = self._excess
        level = level.reshape(-1, BLOCK).min(axis=1)
        self._least: list[np.ndarray] = []
        while not self._least or len(self._least[-1]) > 4:
            level = np.append(level, np.full(2 - len(level) % 2, _FAR, np.int32))
            self._least.append(level)
            level = level.reshape(-1, 2).min(axis=1)

    def closes(self) -> np.ndarray:
        """Where each opening parenthesis is closed, in the order of ``opens``."""
        wanted, at = self._excess[self.opens] - 1, self.opens + 1
        far = self._scan(at, wanted, np.arange(len(at)))
        at[far] = self._block(at[far] // BLOCK, wanted[far]) * BLOCK
        self._scan(at, wanted, far)
        return at

    def _scan(self, at: np.ndarray, wanted: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Move the active places on to the wanted excess; returns those that reach the next block first."""
        ends, over = (at // BLOCK + 1) * BLOCK, [active[:0]]
        while len(active):
            active = active[self._excess[at[active]] != wanted[active]]
            at[active] += 1
            done = at[active] == ends[active]
            over.append(active[done])
            active = active[~done]
        return np.concatenate(over)

    def _block(self, block: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The first block from ``block`` on in which the excess falls to what is wanted."""
        height, active = np.zeros(len(block), np.int64), np.arange(len(block))
        for k, least in enumerate(self._least):
            for checked in (np.ones(len(active), bool), None):
                checked = block[active] % 2 == 1 if checked is None else checked
                low = checked & (least[block[active]] <= wanted[active])
                height[active[low]] = k
                block[active[checked & ~low]] += 1
                active = active[~low]
            block[active] //= 2
        for k in range(len(self._least) - 1, 0, -1):
            down = np.flatnonzero(height >= k)
            block[down] *= 2
            block[down] += self._least[k - 1][block[down]] > wanted[down]
        return block
