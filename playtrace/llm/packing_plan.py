"""Compute a bin-packing plan for training sequences from the histogram of chunk lengths.

A configuration is a multiset of lengths that fits in one sequence. The configuration linear program
(Gilmore and Gomory, 1961) covers the histogram with as few sequences as possible. Its size, like the
cost of everything in this module, depends on the sequence capacity rather than the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Configuration = tuple[int, ...]

# Approximate number of pricing rounds. With fewer distinct lengths, each round takes a smaller step.
MAX_PRICING_ROUNDS = 4000

# One full step lowers the price of a length by roughly this fraction.
_DECAY = 0.12

# Initial prices are slightly superlinear in length, so long chunks go first and short ones fill gaps.
_PRICE_POWER = 1.001

# Pricing stops once a configuration is provably within this relative gap of the optimum.
_PRICING_SLACK = 2e-4


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return integer configuration counts that cover the histogram exactly.

    The LP solution is rounded down, leaving less than one sequence's worth of chunks per
    configuration. The remaining chunks are packed using best-fit decreasing.
    """
    solution = solve_configuration_lp(histogram, capacity)
    plan = +Counter({lengths: math.floor(count) for lengths, count in solution.items()})
    remaining = Counter(histogram)
    for lengths, count in plan.items():
        length_counts = Counter(lengths)
        plan[lengths] = min(
            count, *(remaining[length] // n for length, n in length_counts.items())
        )
        remaining.subtract(
            {length: n * plan[lengths] for length, n in length_counts.items()}
        )
    return _add_by_best_fit(+plan, +remaining, capacity)


def solve_configuration_lp(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Find fractional configuration counts that cover the histogram, using multiplicative weights.

    Implements the covering algorithm of Young (2001). Each length has a price. Every round adds a
    small amount of the highest-value configuration and decays the prices of its lengths according
    to the fraction of their demand it covers. A length is dropped once its demand is met.
    """
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    unmet_demand = demand.copy()
    prices = np.where(demand > 0, np.arange(capacity + 1) ** _PRICE_POWER, 0)
    step_size = min(1, len(histogram) / MAX_PRICING_ROUNDS)
    solution: Counter[Configuration] = Counter()
    while prices.any():
        configuration = solve_knapsack(prices)
        lengths, counts = np.unique(configuration, return_counts=True)
        # Increments much smaller than one chunk would be lost in rounding anyway.
        step_demand = np.maximum(step_size * demand[lengths], 1)
        increment = (np.minimum(step_demand, unmet_demand[lengths]) / counts).min()
        solution[configuration] += increment
        unmet_demand[lengths] -= increment * counts
        prices[lengths] *= np.exp(-_DECAY * increment * counts / step_demand)
        prices[lengths[unmet_demand[lengths] <= 1e-12 * demand[lengths]]] = 0
    return dict(solution)


def solve_knapsack(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack with item values `prices[length]` by dynamic programming.

    `best_values[space]` is the maximum value achievable in that space with the lengths added so far.
    The most promising length is added next, until an upper bound rules out further improvement.
    """
    capacity = len(prices) - 1
    sizes = np.arange(capacity + 1)
    densities = prices / np.maximum(sizes, 1)
    best_values = np.zeros(capacity + 1)
    added_lengths = []
    total_values = prices
    while densities.any():
        # Bound the value of the space left for unprocessed lengths by the highest density that fits.
        upper_bounds = best_values[::-1] + np.maximum.accumulate(densities) * sizes
        space = upper_bounds.argmax()
        if upper_bounds[space] <= total_values.max() * (1 + _PRICING_SLACK):
            break
        length = int(densities[: space + 1].argmax())
        added_lengths.append(length)
        size, value = length, prices[length]
        while size <= capacity:
            np.maximum(
                best_values[size:], best_values[:-size] + value, out=best_values[size:]
            )
            size, value = 2 * size, 2 * value
        densities[prices <= best_values] = 0
        total_values = prices + best_values[::-1]

    selected = [int(np.where(prices > 0, total_values, 0).argmax())]
    candidates = np.array(added_lengths, int)
    space = capacity - selected[0]
    while len(candidates := candidates[candidates <= space]):
        selected.append(
            int(
                candidates[
                    (prices[candidates] + best_values[space - candidates]).argmax()
                ]
            )
        )
        space -= selected[-1]
    return tuple(sorted(selected, reverse=True))


def _add_by_best_fit(
    plan: Counter[Configuration], histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Add chunks to the plan using best-fit decreasing, processing identical sequences as a group."""
    groups = sorted(
        (capacity - sum(lengths), lengths, n) for lengths, n in plan.items()
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(groups, (length,))
            space, lengths, n = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_sequence = min(space // length, remaining)
            n_filled = min(n, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            insort(
                groups,
                (
                    space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if lengths and n_filled < n:
                insort(groups, (space, lengths, n - n_filled))
    result: Counter[Configuration] = Counter()
    for _, lengths, n in groups:
        result[tuple(sorted(lengths, reverse=True))] += n
    return result
