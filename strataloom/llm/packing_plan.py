"""Bin packing from a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of sequences needed to
cover the demand for every length. Its size depends only on the capacity, not on the number of documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of a length's demand that one step can cover.
_STEP_SHARE = 0.5
# Rate at which a length's weight decays as its demand is covered.
_LEARNING_RATE = 0.05
# How strongly each step favours the highest-priced configurations.
_SELECTIVITY = 50.0
# Per-token price premium for long chunks, which are the hardest to place; short chunks can still fill gaps later.
_LENGTH_BONUS = 0.1


def plan_sequences(histogram: np.ndarray, steps: int = 400) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, such that length ``n`` gets exactly ``histogram[n]`` slots.

    The capacity is the histogram's last index. The LP is solved approximately with up to ``steps`` multiplicative
    weight updates and then rounded down. Remaining chunks are placed using best-fit decreasing.
    """
    plan, unplaced = _round_down(fractional_cover(histogram, steps), histogram)
    return _best_fit(plan, unplaced)


def fractional_cover(
    histogram: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a fractional solution by multiplicative weights, yielding ``(configurations, amounts)`` at each step.

    A length's weight decays exponentially with the fraction of its demand covered, and fully covered lengths are
    dropped (following Young, 2001). Each step prices configurations using these weights and adds the highest-priced
    ones, covering at most a fixed fraction of any length's demand.
    """
    capacity = len(histogram) - 1
    covered = np.zeros(capacity + 1)
    for _ in range(steps):
        lengths = np.flatnonzero(histogram - covered > 1e-6 * histogram)
        if not len(lengths):
            return
        weights = np.exp(-_LEARNING_RATE * covered[lengths] / histogram[lengths])
        prices = weights * lengths * (1 + _LENGTH_BONUS * lengths / capacity)
        configurations, values = highest_price_configurations(lengths, prices, capacity)

        step_limits = np.minimum(_STEP_SHARE * histogram, histogram - covered)
        amounts = step_limits[lengths] * np.exp(
            _SELECTIVITY * (values / values.max() - 1)
        )
        rows, slots = np.nonzero(configurations)
        slot_lengths = configurations[rows, slots]
        usage_ratios = (
            np.bincount(slot_lengths, amounts[rows], capacity + 1)[slot_lengths]
            / step_limits[slot_lengths]
        )
        amounts /= np.maximum(
            1, np.maximum.reduceat(usage_ratios, np.flatnonzero(slots == 0))
        )
        covered += np.bincount(slot_lengths, amounts[rows], capacity + 1)
        yield configurations, amounts


def highest_price_configurations(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-priced configuration starting with each length, zero-padded, along with its price.

    A single unbounded knapsack table covers all lengths, since it holds the optimum for every smaller capacity.
    """
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = prices
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, np.int32)
    for size in range(1, capacity - lengths.min() + 1):
        candidates = price_by_length[size:0:-1] + best_value[:size]
        remainder = candidates.argmax()
        best_value[size] = candidates[remainder]
        last_length[size] = (
            size - remainder
            if price_by_length[size - remainder]
            else last_length[remainder]
        )

    slots = [lengths.astype(np.int32)]
    free_space = capacity - lengths
    while (slot_lengths := last_length[free_space]).any():
        slots.append(slot_lengths)
        free_space = free_space - slot_lengths
    return np.stack(slots, axis=1), prices + best_value[capacity - lengths]


def _round_down(
    cover: Iterable[tuple[np.ndarray, np.ndarray]], histogram: np.ndarray
) -> tuple[Counter, list[int]]:
    """Round a fractional solution down and return the plan and the number of unplaced chunks per length.

    Fractional remainders carry over to the next configuration that starts with the same length.
    """
    target_counts = Counter()
    carry = np.zeros(len(histogram))
    for configurations, amounts in cover:
        counts, carry[configurations[:, 0]] = np.divmod(
            carry[configurations[:, 0]] + amounts + 1e-9, 1
        )
        for row in np.flatnonzero(counts):
            slot_lengths = configurations[row]
            target_counts[
                tuple(sorted(slot_lengths[slot_lengths > 0].tolist(), reverse=True))
            ] += int(counts[row])

    plan, unplaced = Counter(), histogram.tolist()
    for configuration in sorted(target_counts, reverse=True):
        available = (
            unplaced[length] // configuration.count(length)
            for length in set(configuration)
        )
        plan[configuration] = count = min(target_counts[configuration], *available)
        for length in configuration:
            unplaced[length] -= count
    return +plan, unplaced


def _best_fit(plan: Counter, unplaced: list[int]) -> dict[Configuration, int]:
    """Place the remaining chunks using best-fit decreasing, processing identical sequences in bulk."""
    capacity = len(unplaced) - 1
    bins_by_free_space = defaultdict(list)
    has_bin = np.zeros(capacity + 1, bool)
    has_bin[capacity] = True

    def add_bins(configuration: Configuration, count: int) -> None:
        if configuration and count:
            bins_by_free_space[capacity - sum(configuration)].append(
                (configuration, count)
            )
            has_bin[capacity - sum(configuration)] = True

    for configuration, count in plan.items():
        add_bins(configuration, count)
    for length in range(capacity, 0, -1):
        while remaining := unplaced[length]:
            free_space = length + int(has_bin[length:].argmax())
            configuration, count = (
                bins_by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            has_bin[free_space] = free_space == capacity or bool(
                bins_by_free_space[free_space]
            )
            chunks_per_bin = min(free_space // length, remaining)
            num_filled = min(count, remaining // chunks_per_bin)
            add_bins(configuration, count - num_filled)
            add_bins(configuration + (length,) * chunks_per_bin, num_filled)
            unplaced[length] -= num_filled * chunks_per_bin

    final_plan = Counter()
    for groups in bins_by_free_space.values():
        for configuration, count in groups:
            final_plan[configuration] += count
    return dict(sorted(final_plan.items(), reverse=True))
