"""Dynamic programming solver for the 0/1 knapsack problem with integer gains."""

import numpy as np


def solve_knapsack(
    costs: np.ndarray, gains: np.ndarray, capacity: float, max_gain: int
) -> np.ndarray:
    """Return a mask of the items that maximise total gain within ``capacity``. ``max_gain`` must bound that total."""
    min_cost = np.full(max_gain + 1, np.inf)
    min_cost[0] = 0
    improved_masks = []
    for cost, gain in zip(costs, gains):
        cost_with_item = np.concatenate([np.full(gain, np.inf), min_cost + cost])[
            : max_gain + 1
        ]
        improved_masks.append(np.packbits(cost_with_item < min_cost))
        min_cost = np.minimum(min_cost, cost_with_item)

    selected = np.zeros(len(costs), dtype=bool)
    remaining_gain = np.flatnonzero(min_cost <= capacity)[-1]
    for item in reversed(range(len(costs))):
        if np.unpackbits(improved_masks[item])[remaining_gain]:
            selected[item] = True
            remaining_gain -= gains[item]
    return selected
