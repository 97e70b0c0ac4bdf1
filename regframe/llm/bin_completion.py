"""Packing lengths into as few bins as possible, by how often each length occurs.

Equal lengths are interchangeable, so a plan says which filling is used how many times. It is
never longer than a few fillings for each distinct length, however many items there are.

Best fit, longest first, gives a first plan. If that may need more bins than the least number
that any plan needs, a branch-and-bound search completes bins around the longest item left. It
tries only fillings that no other one dominates, those with the least waste first, and gives a
branch up once its waste means as many bins as the best plan so far.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

#: A bin's lengths, longest first, each with its number of copies.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that every plan needs at least.

    For each limit k, items over ``capacity - k`` stand alone, other items over half a bin need a
    bin each, and those from k up to half a bin fill what these leave free.
    """
    n = np.zeros(capacity + 1, dtype=np.int64)
    for size, many in counts.items():
        n[size] = many
    upto = np.concatenate(([0], np.cumsum(n)))  # items shorter than the index
    total = np.concatenate(([0], np.cumsum(n * np.arange(capacity + 1))))
    k, half = np.arange(capacity // 2 + 1), capacity // 2 + 1
    large, large_sum = upto[capacity - k + 1] - upto[half], total[capacity - k + 1] - total[half]
    rest = total[half] - total[k] - (large * capacity - large_sum)
    return int((upto[-1] - upto[half] + np.maximum(0, -(-rest // capacity))).max())


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Each item, longest first, goes to the fullest bin that has room for it."""
    bins: dict[int, Counter[Filling]] = {}  # by the room that they have left
    rooms: list[int] = []

    def put(filling: Filling, room: int, times: int) -> None:
        if times:
            if room not in bins:
                bins[room] = Counter()
                insort(rooms, room)
            bins[room][filling] += times

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                filling, room, there = (), capacity, left
            else:
                room = rooms[at]
                filling, there = bins[room].popitem()
                if not bins[room]:
                    del bins[room], rooms[at]
            copies = min(room // size, left)  # a bin stays the fullest one with room until it is full
            times = min(there, left // copies)
            put((*filling, (size, copies)), room - copies * size, times)
            if filling:
                put(filling, room, there - times)
            left -= copies * times
    return [(filling, times) for group in bins.values() for filling, times in group.items()]


def fillings(counts: dict[int, int], room: int, most_waste: int) -> Iterator[tuple[Filling, int]]:
    """Fillings of ``room`` with their waste, least waste first and long items first."""
    sizes = sorted((s for s in counts if s <= room), reverse=True)
    whole = (1 << (room + 1)) - 1
    sums = [1]  # bit i: the shorter sizes can add up to i
    for size in reversed(sizes):
        reached, left, step = sums[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            reached |= reached << (size * step) & whole
            left, step = left - step, step * 2
        sums.append(reached)
    sums.reverse()

    def exact(at: int, target: int) -> Iterator[Filling]:
        while target and sizes[at] > target:
            at += 1
        if not target:
            yield ()
            return
        for copies in range(min(counts[sizes[at]], target // sizes[at]), -1, -1):
            if sums[at + 1] >> (target - copies * sizes[at]) & 1:
                for rest in exact(at + 1, target - copies * sizes[at]):
                    yield ((sizes[at], copies), *rest) if copies else rest

    for waste in range(min(most_waste, room) + 1):
        if sums[0] >> (room - waste) & 1:
            for filling in exact(0, room - waste):
                yield filling, waste


def dominated(filling: Filling, counts: dict[int, int], waste: int) -> bool:
    """Whether one free item could take the place of one, two or all items of the filling, which
    then fit into it: the items that it frees are at least as easy to pack."""
    used = dict(filling)
    free = {size for size, many in counts.items() if many > used.get(size, 0)}
    sizes = list(used)
    several = {a + b for i, a in enumerate(sizes) for b in sizes[i + 1 :]} | {2 * a for a, n in filling if n > 1}
    if sum(used.values()) > 1:
        several.add(sum(size * n for size, n in filling))
    longer = {size + more for size in sizes for more in range(1, waste + 1)}
    return bool(free & (several | longer | {x + more for x in several for more in range(1, waste + 1)})) or (
        not filling and any(size <= waste for size in free)
    )


def pack_lengths(counts: dict[int, int], capacity: int, most_steps: int = 5_000) -> Plan:
    """A plan with as few bins as are found.

    ``counts`` has the number of items of each length, 1 to ``capacity``. The search ends once
    ``most_steps`` fillings were looked at; the best plan until then packs all items, as every plan does.
    """
    counts = {size: n for size, n in counts.items() if n}
    if not counts:
        return []
    if min(counts) < 1 or max(counts) > capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    best = best_fit(counts, capacity)
    used, needed = sum(times for _, times in best), least_bins(counts, capacity)
    total = sum(size * n for size, n in counts.items())

    left, path, waste = dict(counts), [], 0

    def choices() -> Iterator[tuple[Filling | None, int]]:
        """Ways to fill a bin around the longest item; None for each one that another dominates."""
        longest = max(left)
        rest = {size: n - (size == longest) for size, n in left.items() if n > (size == longest)}
        for filling, lost in fillings(rest, capacity - longest, (used - 1) * capacity - total - waste):
            if dominated(filling, rest, lost):
                yield None, lost
            elif filling and filling[0][0] == longest:
                yield ((longest, filling[0][1] + 1), *filling[1:]), lost
            else:
                yield ((longest, 1), *filling), lost

    def take(filling: Filling, times: int) -> None:
        for size, copies in filling:
            left[size] = left.get(size, 0) - copies * times
            if not left[size]:
                del left[size]

    open_choices = [choices()] if used > needed else []
    while open_choices and most_steps:
        filling, lost = next(open_choices[-1], (None, -1))
        most_steps -= 1
        if filling is None and lost >= 0:
            continue
        if filling is None:
            open_choices.pop()
            if path:
                undone, times, lost = path.pop()
                take(undone, -times)
                waste -= lost * times
            continue
        times = min(left[size] // copies for size, copies in filling)
        if waste + lost * times > (used - 1) * capacity - total:
            continue
        take(filling, times)
        waste += lost * times
        path.append((filling, times, lost))
        if left:
            open_choices.append(choices())
            continue
        best, used = [(f, t) for f, t, _ in path], sum(t for _, t, _ in path)
        if used == needed:
            break
        open_choices.append(iter(()))
    return best
