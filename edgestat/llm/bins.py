"""Packing of lengths into bins of one capacity by bin completion.

Only lengths matter to a packing, and there are at most ``capacity`` of them, so
everything runs on a histogram, however many pieces there are. Best fit gives the
first incumbent. Branch and bound then tries to do with fewer bins: it takes the
largest length left, goes through the undominated fillings of the room beside it,
the fullest first, and turns back where the bins allowed would waste more than they
can. A filling is applied as often as the counts allow, or once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count

import numpy as np

# The most fillings to look at, half of those left for each number of bins tried. Where it
# ends the search, there may be more bins than the fewest possible; no piece is ever lost.
SEARCH_STEPS = 60_000
Bins = list[tuple[int, list[int]]]


def fewest(counts: np.ndarray) -> int:
    """A lower bound on the bins for ``counts[length]`` pieces of each length: pieces
    over half a bin need one each, and only their room beside pieces of k or more is of use."""
    capacity = len(counts) - 1
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half, k = capacity // 2, np.arange(capacity // 2 + 1)
    alone = number[capacity] - number[capacity - k]
    large = number[capacity - k] - number[half]
    room = large * capacity - (total[capacity - k] - total[half])
    small = total[half] - np.where(k > 0, total[k - 1], 0)
    return int((alone + large + np.maximum(0, -((room - small) // capacity))).max())


def best_fit(counts: np.ndarray) -> Bins:
    """Lengths in descending order, each piece in the fullest bin that takes it."""
    capacity = len(counts) - 1
    open_bins: dict[int, Bins] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_bins if r >= length) + [capacity]:
            groups = open_bins.pop(room, []) if room < capacity else [(left, [])]
            while groups and left:
                times, filling = groups.pop()
                each = room // length
                for copies, uses in ((each, min(times, left // each)), (left % each, 1)):
                    if copies and uses and times and left >= copies:
                        open_bins.setdefault(room - copies * length, []).append((uses, filling + [length] * copies))
                        times, left = times - uses, left - uses * copies
                if times and room < capacity:
                    groups.append((times, filling))
            if groups and room < capacity:
                open_bins.setdefault(room, []).extend(groups)
    return [group for groups in open_bins.values() for group in groups]


def _dominated(filling: list[int], available: int, waste: int) -> bool:
    """Whether an available length (bits) could take the place of some of the
    filling's pieces and leave less room, or of several that are as long together."""
    # Bit t of one and of more tells whether one piece, or several, are t long together.
    one, more = 0, 0
    for length in filling:
        more |= (one | more) << length
        one |= 1 << length
    longer, width = (one | more | 1) << 1 if waste else 0, 1
    while width < waste:
        step = min(width, waste - width)
        longer |= longer << step
        width += step
    return bool(available & (more | longer))


def fillings(room: int, counts: np.ndarray, slack: int) -> Iterator[list[int] | None]:
    """Undominated choices of pieces (lengths descending) that leave at most ``slack``
    of the room, the fullest first and longer pieces before shorter; None for each dominated one."""
    lengths = [n for n in np.flatnonzero(counts)[::-1].tolist() if n <= room]
    most = [min(int(counts[n]), room // n) for n in lengths]
    # Bit t of sums[i] tells whether the lengths from the i-th on can add up to t.
    sums = [1]
    for n, copies in zip(reversed(lengths), reversed(most)):
        reached, step = sums[-1], 1
        while copies:
            step = min(step, copies)
            reached |= reached << step * n
            copies -= step
            step *= 2
        sums.append(reached & ((1 << room + 1) - 1))
    sums.reverse()
    for total in range(room, max(room - slack, 0) - 1, -1):
        if not sums[0] >> total & 1:
            continue
        stack = [(0, total, [])]
        while stack:
            i, left, chosen = stack.pop()
            if left:
                # Fewer copies are pushed first, so that more are tried first.
                for copies in range(min(most[i], left // lengths[i]) + 1):
                    if sums[i + 1] >> left - copies * lengths[i] & 1:
                        stack.append((i + 1, left - copies * lengths[i], chosen + [lengths[i]] * copies))
                continue
            used = np.bincount(chosen, minlength=1) if chosen else []
            available = sum(1 << n for n, m in zip(lengths, most) if counts[n] > (used[n] if n < len(used) else 0))
            yield None if _dominated(chosen, available, room - total) else chosen


def complete(counts: np.ndarray, bins: int, steps: int) -> Bins | None:
    """A packing into at most ``bins`` bins, or None if none is found in so many steps."""
    capacity = len(counts) - 1
    spare = bins * capacity - int(counts @ np.arange(capacity + 1))
    seen: set[int] = set()

    def children(counts: np.ndarray, bins: int, spare: int) -> Iterator[tuple | None]:
        largest = int(np.flatnonzero(counts)[-1])
        rest = counts.copy()
        rest[largest] -= 1
        for filling in fillings(capacity - largest, rest, spare):
            if filling is None:
                yield None
                continue
            filling = [largest, *filling]
            used, waste = np.bincount(filling, minlength=capacity + 1), capacity - sum(filling)
            times = int((counts[used > 0] // used[used > 0]).min())
            if waste:
                times = min(times, spare // waste)
            for n in sorted({times, 1}, reverse=True):
                yield (n, filling), counts - n * used, bins - n, spare - n * waste

    path: Bins = []
    stack = [children(counts, bins, spare)]
    while stack and steps:
        child = next(stack[-1], ())
        steps -= 1
        if child == ():
            stack.pop()
            path = path[: max(len(stack) - 1, 0)]
        elif child:
            step, left, bins, spare = child
            if not left.any():
                return [*path, step]
            state = hash((left.tobytes(), bins))
            if state not in seen and fewest(left) <= bins:
                seen.add(state)
                path.append(step)
                stack.append(children(left, bins, spare))
    return None


def pack_bins(histogram: dict[int, int], capacity: int, steps: int = SEARCH_STEPS) -> Bins:
    """Fillings of bins as (how many bins, their lengths) for ``{length: count}``."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, pieces in histogram.items():
        counts[length] = pieces
    if not counts.any():
        return []
    size = lambda bins: sum(times for times, _ in bins)
    least, best = fewest(counts), best_fit(counts)
    # The first try may waste what best fit does, the next nothing beyond the lower bound, then ever more.
    tries = chain([size(best) - 1], (least + 2**i - 1 for i in count()))
    for bins in tries:
        if size(best) == least or bins >= size(best) or not steps:
            return best
        steps //= 2
        best = complete(counts, bins, steps) or best
