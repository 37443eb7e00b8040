"""An indexable skip list over the units of a text, with construction and search vectorized in NumPy."""

from typing import NamedTuple

import numpy as np

# Probability that a node is promoted to the next level.
PROMOTION_PROBABILITY = 1 / 8


class SkipListLevel(NamedTuple):
    """One level's nodes, in order. ``down`` is each node's index in the level below, or ``None`` at the bottom level.

    ``widths`` holds the distance from each node to the next on its level, with one row per measure, unit count first.
    """

    widths: np.ndarray
    down: np.ndarray | None


class SkipList:
    """A skip list with one bottom-level node per unit, where each higher level skips most nodes of the level below.

    The first node is present on every level. Which other nodes are promoted affects only search time, not results.
    """

    def __init__(self, *sizes: np.ndarray):
        """Build the list from the size of each unit in one or more measures, such as code points and bytes."""
        rng = np.random.default_rng(0)
        widths = np.stack((np.ones_like(sizes[0]), *sizes), dtype=np.int32)
        self.lanes = [SkipListLevel(widths, None)]
        while (n_nodes := widths.shape[1]) > 1:
            promoted = rng.random(n_nodes, np.float32) < PROMOTION_PROBABILITY
            promoted[0] = True
            down = np.flatnonzero(promoted)
            widths = np.add.reduceat(widths, down, axis=1, dtype=np.int32)
            self.lanes.append(SkipListLevel(widths, down))

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the total size of the first ``ranks`` units in each measure. Ranks range from 0 to the unit count.

        All searches descend the levels together. On each level, a search advances as far as its rank allows.
        """
        nodes = np.zeros(len(ranks), np.int64)
        totals = np.zeros((len(self.lanes[0].widths), len(ranks)), np.int64)
        active = np.flatnonzero(ranks)
        for widths, down in reversed(self.lanes):
            advancing = active
            while len(
                advancing := advancing[
                    totals[0, advancing] + widths[0, nodes[advancing]]
                    <= ranks[advancing]
                ]
            ):
                totals[:, advancing] += widths[:, nodes[advancing]]
                nodes[advancing] += 1
                advancing = advancing[totals[0, advancing] < ranks[advancing]]
            active = active[totals[0, active] < ranks[active]]
            if down is not None:
                nodes[active] = down[nodes[active]]
        return totals[1:]
