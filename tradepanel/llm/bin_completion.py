"""Packing of whole numbers into bins of equal capacity by bin completion.

Items are given as counts of each size, so the work depends on the capacity and
not on how many items there are. The better of two packings is the first incumbent:
best fit, larger items first, and the one in which each bin is opened by the largest
item left and completed by the fullest filling. As long as the incumbent has more
bins than the total size needs, its most wasteful bins are opened again and searched
by branch and bound over all fillings around the largest item that no other
dominates; a filling is cut off when the waste so far exceeds what one bin fewer
would leave. If that finds nothing, twice as many bins are opened, up to all of
them; then the packing is proved to be the smallest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

#: Bins that the search opens again at first.
REOPENED = 12
#: Fillings that are tried in all; then the incumbent stands, though it may not be the smallest.
TRIES = 5_000

Pattern = tuple[tuple[int, ...], int]  # sizes in one bin, largest first; how many such bins


def reachable(counts: dict[int, int], room: int) -> list[tuple[int, int, int]]:
    """For each size up to room, in rising order: the size, its count, and the
    sums up to room that smaller sizes can make, as bits of a number."""
    sums, steps, inside = 1, [], (1 << (room + 1)) - 1
    for size in sorted(size for size in counts if size <= room):
        steps.append((size, counts[size], sums))
        left, part = min(counts[size], room // size), 1
        while left:
            part = min(part, left)
            sums |= (sums << (part * size)) & inside
            left, part = left - part, part * 2
    return [*steps, (room + 1, 0, sums)]


def fillings(counts: dict[int, int], room: int, waste: int) -> Iterator[tuple[int, ...]]:
    """All fillings of a room that leave at most waste, the fullest first, and of
    equal sums those with larger items first."""
    steps = reachable(counts, room)

    def choose(end: int, rest: int) -> Iterator[tuple[int, ...]]:
        """Sizes before place end that make up the rest."""
        if not rest:
            yield ()
            return
        for place in range(end - 1, -1, -1):
            size, count, smaller = steps[place]
            if not steps[place + 1][2] >> rest & 1:
                return  # neither this size nor smaller ones can
            for used in range(min(count, rest // size), 0, -1):
                if smaller >> (rest - used * size) & 1:
                    for others in choose(place, rest - used * size):
                        yield (size,) * used + others

    for total in range(room, max(room - waste, 0) - 1, -1):
        if steps[-1][2] >> total & 1:
            yield from choose(len(steps) - 1, total)


def dominated(filling: tuple[int, ...], left: dict[int, int], room: int) -> bool:
    """Whether an item left over fits in place of smaller ones, or of none, that are no larger together.

    room: what the filling leaves. Whatever holds the item in another bin could hold
    those smaller ones instead, so the filling need not be tried.
    """
    smaller, sums = sorted(filling, reverse=True), 1
    for size in sorted(left):
        while smaller and smaller[-1] < size:
            sums |= sums << smaller.pop()
        least = max(size - room, 0)
        if sums >> least & ((1 << (size - least + 1)) - 1):
            return True
    return False


def without(counts: dict[int, int], sizes: tuple[int, ...], copies: int = 1) -> dict[int, int]:
    left = dict(counts)
    for size in sizes:
        left[size] -= copies
        if not left[size]:
            del left[size]
    return left


def search(counts: dict[int, int], capacity: int, bins: int, tries: list[int]) -> list[tuple[int, ...]] | None:
    """A packing into at most that many bins, or None if there is none or the tries run out."""

    def open_bin(counts: dict[int, int], waste: int) -> tuple:
        largest = max(counts)
        rest = without(counts, (largest,))
        return largest, rest, waste, fillings(rest, capacity - largest, waste)

    waste = bins * capacity - sum(size * count for size, count in counts.items())
    levels, chosen = [open_bin(counts, waste)] if waste >= 0 else [], []
    while levels:
        largest, rest, waste, options = levels[-1]
        if (filling := next(options, None)) is None:
            levels.pop()
            continue
        tries[0] -= 1
        if tries[0] < 0:
            return None
        left, room = without(rest, filling), capacity - largest - sum(filling)
        if dominated(filling, left, room):
            continue
        chosen[len(levels) - 1 :] = [(largest, *filling)]
        if not left:
            return chosen
        levels.append(open_bin(left, waste - room))
    return None


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Each item, larger ones first, goes where it leaves least room; equal bins are filled together."""
    bins: dict[int, list[Pattern]] = {}  # by the room they have left
    rooms = 0  # those rooms, as bits of a number
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            if fitting := rooms >> size:
                room = size + (fitting & -fitting).bit_length() - 1
                sizes, copies = bins[room].pop()
            else:
                room, sizes, copies = capacity, (), left
            each = min(room // size, left)
            taken = min(copies, left // each)
            left -= taken * each
            if sizes and copies > taken:
                bins[room].append((sizes, copies - taken))
            elif sizes and not bins[room]:
                rooms ^= 1 << room
            bins.setdefault(room - each * size, []).append((sizes + (size,) * each, taken))
            rooms |= 1 << (room - each * size)
    return [pattern for patterns in bins.values() for pattern in patterns]


def complete(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Each bin holds the largest item left and the fullest filling around it."""
    left, patterns = counts, []
    while left:
        largest = max(left)
        sizes = (largest, *next(fillings(without(left, (largest,)), capacity - largest, capacity)))
        copies = min(left[size] // sizes.count(size) for size in set(sizes))
        left = without(left, sizes, copies)
        patterns.append((sizes, copies))
    return patterns


def pack(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Bins for all items; counts: how many items have each size from 1 to capacity."""
    counts = {size: count for size, count in counts.items() if count}
    number = lambda patterns: sum(copies for _, copies in patterns)
    least = -(-sum(size * count for size, count in counts.items()) // capacity)
    patterns = min(best_fit(counts, capacity), complete(counts, capacity), key=number)
    tries, reopened = [TRIES], REOPENED
    while number(patterns) > least and tries[0] > 0:
        kept, opened = sorted(patterns, key=lambda pattern: -sum(pattern[0])), []
        while kept and len(opened) < reopened:
            sizes, copies = kept.pop()
            taken = min(copies, reopened - len(opened))
            opened += [sizes] * taken
            if copies > taken:
                kept.append((sizes, copies - taken))
        pool = Counter(size for sizes in opened for size in sizes)
        if (better := search(pool, capacity, len(opened) - 1, tries)) is not None:
            patterns = kept + [(sizes, 1) for sizes in better]
        elif kept:
            reopened *= 2
        else:
            break
    return patterns
