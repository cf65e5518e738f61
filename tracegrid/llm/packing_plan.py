"""Bin packing on a histogram of lengths: Martello and Toth's dominance reduction, then best fit decreasing.

Pieces of equal length are interchangeable, so each decision is made once for all bins that it applies to. The size of
a plan therefore depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice, repeat
from typing import NamedTuple


class BinGroup(NamedTuple):
    """``count`` identical bins, each with ``free`` unused tokens and ordered ``(length, copies)`` as ``contents``."""

    free: int
    contents: tuple[tuple[int, int], ...]
    count: int


class _UnpackedPieces:
    """Length histogram of the pieces not yet packed. Lookups skip one piece per entry in ``excluded``."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = {length: count for length, count in counts.items() if count}
        self.lengths = sorted(self.counts)

    def largest(self, limit: int, excluded: Sequence[int]) -> int:
        """Return the largest available length up to ``limit``, or 0 if there is none."""
        candidates = map(
            self.lengths.__getitem__, reversed(range(bisect_right(self.lengths, limit)))
        )
        return next(
            (
                length
                for length in candidates
                if self.counts[length] > excluded.count(length)
            ),
            0,
        )

    def ascending(self, above: int, excluded: Sequence[int]) -> Iterator[int]:
        """Yield the length of each piece longer than ``above``, in ascending order."""
        for length in map(
            self.lengths.__getitem__,
            range(bisect_right(self.lengths, above), len(self.lengths)),
        ):
            yield from repeat(length, self.counts[length] - excluded.count(length))

    def can_fit(
        self, num_pieces: int, free_space: int, excluded: Sequence[int], above: int = 0
    ) -> bool:
        """Return whether ``num_pieces`` pieces, each longer than ``above``, fit into ``free_space`` together."""
        shortest = list(islice(self.ascending(above, excluded), num_pieces))
        return len(shortest) == num_pieces and sum(shortest) <= free_space

    def remove_all(self, pattern: Counter[int]) -> int:
        """Remove the pieces in ``pattern`` as many times as possible and return the number of bins they fill."""
        num_bins = min(
            self.counts[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            self.counts[length] -= num_bins * copies
            if not self.counts[length]:
                del self.counts[length], self.lengths[bisect_left(self.lengths, length)]
        return num_bins


def _find_dominant_set(
    unpacked: _UnpackedPieces, length: int, capacity: int
) -> list[int] | None:
    """Find up to three pieces, one of them of ``length``, that provably dominate every other bin with that piece.

    Set A dominates set B if B can be partitioned into subsets that are each no larger than a distinct piece of A.
    Swapping those subsets for the pieces turns any optimal packing into one that contains A as a bin. Returns ``None``
    if no such set is found.
    """
    free_space = capacity - length
    second = unpacked.largest(free_space, [length])
    if not second:
        return [length]
    if second == free_space or not unpacked.can_fit(2, free_space, [length]):
        return [length, second]
    if unpacked.can_fit(3, free_space, [length]):
        return None
    if third := unpacked.largest(free_space - second, [length, second]):
        return (
            None
            if unpacked.can_fit(2, free_space, [length], above=third)
            else [length, second, third]
        )
    for shorter in unpacked.lengths[: bisect_right(unpacked.lengths, free_space // 2)]:
        is_available = unpacked.counts[shorter] > (shorter == length)
        if (
            is_available
            and shorter + unpacked.largest(free_space - shorter, [length, shorter])
            > second
        ):
            return None
    return [length, second]


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Repeatedly fix bins that belong to some optimal packing. Return them and the remaining histogram."""
    unpacked = _UnpackedPieces(counts)
    fixed = []
    previous_count = -1
    while previous_count < len(fixed):
        previous_count = len(fixed)
        for length in unpacked.lengths[::-1]:
            while length in unpacked.counts and (
                dominant := _find_dominant_set(unpacked, length, capacity)
            ):
                # Removing pieces only eliminates alternatives, so the set stays dominant as long as it can be formed.
                pattern = Counter(dominant)
                fixed.append(
                    BinGroup(
                        capacity - sum(dominant),
                        tuple(pattern.items()),
                        unpacked.remove_all(pattern),
                    )
                )
    return fixed, unpacked.counts


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each piece, longest first, into the fullest bin that has room for it."""
    groups = [BinGroup(capacity, (), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            group = groups.pop(bisect_left(groups, (length,)))
            copies = min(group.free // length, remaining)
            bins_used = min(group.count, remaining // copies)
            insort(
                groups,
                BinGroup(
                    group.free - copies * length,
                    (*group.contents, (length, copies)),
                    bins_used,
                ),
            )
            if bins_used < group.count:
                insort(groups, group._replace(count=group.count - bins_used))
            remaining -= bins_used * copies
    return [group for group in groups if group.contents]
