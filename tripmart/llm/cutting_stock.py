"""Cutting stock by column generation: how to fill sequences of one capacity from a histogram of piece lengths.

A pattern is a multiset of lengths that fits one sequence. The linear program over patterns starts
with one pattern per length; a knapsack over the current prices finds the next pattern worth
adding. The work depends on the number of distinct lengths (at most the capacity), never on the
number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

Pattern = dict[int, int]


def _best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths within the capacity, by dynamic programming (lengths ascending)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if k := fitting[room]:
            values = best[room - lengths[:k]] + prices[:k]
            i = int(values.argmax())
            # Of equally good fillings the fuller one wins, so a tie takes an item too.
            if values[i] >= best[room] - 1e-12 and prices[i] > 0:
                best[room], last[room] = values[i], i
    counts, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            counts[last[room]] += 1
            room -= lengths[last[room]]
    return best[capacity], counts


def solve_patterns(lengths: np.ndarray, demand: np.ndarray, patterns: np.ndarray, capacity: int, tolerance: float = 0.005) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, close to the least number of sequences.

    The gap left is at most ``tolerance`` of that number, or a fiftieth of a sequence per length,
    which is less than rounding costs later.

    ``patterns`` is a basis to start from: square, invertible and able to meet the demand. Columns
    are priced by duals drawn towards the best ones known, at first a piece's share of a sequence;
    plain duals swing too far to find useful patterns.
    """
    inverse = np.linalg.inv(patterns)
    uses = np.maximum(inverse @ demand, 0)
    centre = lengths / capacity
    bound = float(centre @ demand)
    while uses.sum() - bound > max(tolerance * bound, len(lengths) / 50):
        prices = inverse.sum(axis=0)
        for pull in (0.9, 0.5, 0.0):
            drawn = pull * centre + (1 - pull) * prices
            value, column = _best_pattern(lengths, drawn, capacity)
            # Prices divided by the best pattern's value overprice no pattern, which bounds the optimum from below.
            if float(drawn @ demand) / value > bound:
                centre, bound = drawn / value, float(drawn @ demand) / value
            if prices @ column > 1 + tolerance / 2:
                break
        else:
            break
        direction = inverse @ column
        ratios = np.where(direction > 1e-9, uses / np.where(direction > 1e-9, direction, 1), np.inf)
        out = int(ratios.argmin())
        step = ratios[out]
        uses = np.maximum(uses - step * direction, 0)
        uses[out] = step
        row = inverse[out] / direction[out]
        inverse -= np.outer(direction, row)
        inverse[out] = row
        patterns[:, out] = column
    return patterns, uses


def _fullest(copies: dict[int, int], capacity: int) -> Pattern:
    """A pattern with the longest length at hand and those others that fill the rest best; ``copies`` bounds each."""
    longest = max(copies)
    items = [n for n in sorted(copies, reverse=True) for _ in range(min(copies[n] - (n == longest), (capacity - longest) // n))]
    reach = [1]
    room = (1 << (capacity - longest + 1)) - 1
    for n in items:
        reach.append((reach[-1] | reach[-1] << n) & room)
        if reach[-1] >> (capacity - longest):
            break
    total, pattern = reach[-1].bit_length() - 1, Counter({longest: 1})
    for k in range(len(reach) - 1, 0, -1):
        if not reach[k - 1] >> total & 1:
            pattern[items[k - 1]] += 1
            total -= items[k - 1]
    return dict(pattern)


def _fill_one_by_one(left: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Use the fullest pattern as often as its pieces last, then the next."""
    left, plan = +left, []
    while left:
        pattern = _fullest(left, capacity)
        use = min(left[n] // c for n, c in pattern.items())
        plan.append((pattern, use))
        left.subtract({n: c * use for n, c in pattern.items()})
        left = +left
    return plan


def _starting_basis(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """One pattern per length that meets the demand: each is used, in fractions, until that length runs out."""
    place, left = {int(n): i for i, n in enumerate(lengths)}, dict(zip(map(int, lengths), demand))
    basis = np.zeros((len(lengths), len(lengths)))
    while left:
        pattern = _fullest({n: capacity // n for n in left}, capacity)
        ended = min(pattern, key=lambda n: left[n] / pattern[n])
        use = left.pop(ended) / pattern[ended]
        for n, c in pattern.items():
            basis[place[n], place[ended]] = c
            if n != ended:
                left[n] = max(left[n] - c * use, 0.0)
    return basis


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns with whole numbers of uses that place every piece of the histogram exactly once.

    The linear program starts from a greedy plan. Its uses are rounded down; the pieces this
    leaves, a few for each length, fill further sequences one by one.
    """
    plan = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    left = Counter({n: c for n, c in histogram.items() if n < capacity and c > 0})
    if not left:
        return plan
    lengths = np.array(sorted(left), dtype=np.int64)
    # A trace of noise keeps the simplex steps from stalling on ties.
    demand = np.array([left[n] for n in lengths]) + np.random.default_rng(5).uniform(0, 1e-4, len(lengths))
    basis = _starting_basis(lengths, demand, capacity)
    patterns, uses = solve_patterns(lengths, demand, basis, capacity)
    for column, use in zip(patterns.T, np.floor(uses + 1e-3).astype(int)):
        pattern = {int(lengths[i]): int(column[i]) for i in np.flatnonzero(column)}
        use = min([int(use), *(left[n] // c for n, c in pattern.items())])
        if use:
            plan.append((pattern, use))
            left.subtract({n: c * use for n, c in pattern.items()})
    return plan + _fill_one_by_one(left, capacity)
