"""Plan sequence packing from a histogram of piece lengths.

The histogram has at most ``capacity`` entries regardless of corpus size, and each pattern is repeated until its pieces
run out. As a result, neither planning time nor plan size grows with the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

PADDING_TOLERANCES = (0, 2, 8)
# Number of steps in which exact-fit patterns are undone and their pieces repacked with best fit.
BACKTRACK_STEPS = 8


class PackingPattern(NamedTuple):
    """The piece ``lengths`` packed into one sequence, and the number of ``copies`` of that layout."""

    lengths: tuple[int, ...]
    copies: int


class _PieceInventory:
    """Counts of unplaced pieces, with an index of the sums of one, two and three available lengths.

    ``ways[k][s]`` is the number of ordered k-tuples of available lengths that sum to s. Sums are used directly as array
    indices, since only those up to the capacity matter. The index ignores per-length piece counts; lookups check them.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        singles = np.sign(self.counts)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self.ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def take(self, length: int, num_pieces: int) -> None:
        self.counts[length] -= num_pieces
        if self.counts[length]:
            return

        def shift_by_length(sums: np.ndarray) -> np.ndarray:
            return np.pad(sums[:-length], (length, 0))

        # As polynomials, pairs and triples are the square and cube of singles. Update them for the removed term.
        singles, pairs, triples = self.ways.values()
        new_singles = np.sign(self.counts)
        new_pairs = pairs - shift_by_length(singles + new_singles)
        new_triples = triples - shift_by_length(
            2 * pairs + new_pairs - shift_by_length(singles)
        )
        self.ways = {1: new_singles, 2: new_pairs, 3: new_triples}

    def longest(self, max_length: int, selected: Counter) -> int:
        """Return the longest length up to ``max_length`` still available after ``selected``, or 0 if there is none."""
        available_lengths = np.flatnonzero(self.counts[: max_length + 1])[::-1]
        return next(
            (
                int(length)
                for length in available_lengths
                if self.counts[length] > selected[length]
            ),
            0,
        )

    def complements(
        self, gap: int, num_pieces: int, selected: Counter, min_length: int = 1
    ) -> Iterator[Counter]:
        """Yield each extension of ``selected`` by ``num_pieces`` pieces whose lengths sum to ``gap``.

        The most balanced combinations come first, which saves short pieces for small gaps that nothing else can fill.
        """
        candidates = np.arange(
            gap // num_pieces, (gap if num_pieces == 1 else min_length) - 1, -1
        )
        num_ways = self.ways[1][candidates] * (
            self.ways[num_pieces - 1][gap - candidates] if num_pieces > 1 else 1
        )
        for length in candidates[num_ways > 0].tolist():
            if self.counts[length] > selected[length]:
                extended = selected + Counter([length])
                yield from (
                    self.complements(gap - length, num_pieces - 1, extended, length)
                    if num_pieces > 1
                    else [extended]
                )


def _fill_sequence(
    inventory: _PieceInventory,
    next_length: int,
    capacity: int,
    max_pieces: int,
    tolerance: int,
) -> Counter | None:
    """Select the piece lengths for one sequence, or return None if its padding would exceed ``tolerance``.

    Starts with ``next_length`` and greedily adds the longest piece that fits, until a complement of at most
    ``max_pieces`` pieces fills the gap exactly or nothing else fits.
    """
    selected, gap = Counter(), capacity
    while next_length:
        selected[next_length] += 1
        gap -= next_length
        for num_pieces in range(1, max_pieces + 1):
            if inventory.ways[num_pieces][gap] and (
                exact_fit := next(
                    inventory.complements(gap, num_pieces, selected), None
                )
            ):
                return exact_fit
        next_length = inventory.longest(gap, selected)
    return selected if gap <= tolerance else None


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first, placing each in the sequence where it leaves the least free space."""
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    patterns_by_gap[capacity].append(PackingPattern((), sum(histogram.values())))
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap = next(
                gap for gap in range(length, capacity + 1) if patterns_by_gap.get(gap)
            )
            lengths, copies = patterns_by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            used_copies = min(copies, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, used_copies)
            )
            if copies > used_copies:
                patterns_by_gap[gap].append(
                    PackingPattern(lengths, copies - used_copies)
                )
            remaining -= per_sequence * used_copies
    return [
        pattern
        for gap in sorted(patterns_by_gap)
        for pattern in patterns_by_gap[gap]
        if pattern.lengths
    ]


def _find_tight_patterns(
    histogram: Mapping[int, int], capacity: int, tolerance: int
) -> list[PackingPattern]:
    """Return patterns with at most ``tolerance`` padding in discovery order, skipping lengths that can't start one."""
    inventory = _PieceInventory(histogram, capacity)
    patterns = []
    while longest := inventory.longest(capacity, Counter()):
        if selected := _fill_sequence(
            inventory, longest, capacity, 1, tolerance
        ) or _fill_sequence(inventory, longest, capacity, 3, 0):
            copies = min(
                int(inventory.counts[length]) // per_sequence
                for length, per_sequence in selected.items()
            )
            patterns.append(
                PackingPattern(tuple(sorted(selected.elements(), reverse=True)), copies)
            )
            for length, per_sequence in selected.items():
                inventory.take(length, per_sequence * copies)
        else:
            inventory.take(longest, inventory.counts[longest])
    return patterns


def _complete_with_best_fit(
    patterns: list[PackingPattern], histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return ``patterns`` plus a best-fit packing of the remaining pieces."""
    remaining = Counter(histogram)
    for lengths, copies in patterns:
        for length in lengths:
            remaining[length] -= copies
    return patterns + _best_fit_decreasing(+remaining, capacity)


def _iter_candidate_plans(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[list[PackingPattern]]:
    """Yield a complete plan for each padding tolerance, then plans with fewer exact-fit patterns, down to none."""
    pattern_lists = []
    for tolerance in PADDING_TOLERANCES:
        pattern_lists.append(_find_tight_patterns(histogram, capacity, tolerance))
        yield _complete_with_best_fit(pattern_lists[-1], histogram, capacity)
    for prefix_length in sorted(
        {
            len(pattern_lists[0]) * step // BACKTRACK_STEPS
            for step in range(BACKTRACK_STEPS)
        },
        reverse=True,
    ):
        yield _complete_with_best_fit(
            pattern_lists[0][:prefix_length], histogram, capacity
        )


def sequence_count(patterns: list[PackingPattern]) -> int:
    return sum(pattern.copies for pattern in patterns)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together pack exactly ``histogram[n]`` pieces of each length n from 1 to ``capacity``.

    Each sequence starts with the longest available piece, and the sum index supplies lengths that fill it exactly. The
    remaining pieces are packed with best fit. An exact-fit pattern can consume short pieces that would otherwise have
    fit into padding, so the planner tries each of ``PADDING_TOLERANCES`` and then backtracks, undoing the most recent
    patterns first. It returns the first plan with the fewest sequences, which is never worse than best fit alone.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    best_plan = None
    for plan in _iter_candidate_plans(histogram, capacity):
        best_plan = (
            plan if best_plan is None else min(best_plan, plan, key=sequence_count)
        )
        if sequence_count(best_plan) == lower_bound:
            break
    return best_plan
