"""Bin completion against exact searches and inputs whose best packing is known."""

import random
from collections import Counter

import numpy as np
import pytest

from edgestat.llm.bins import best_fit, fewest, fillings, pack_bins


def bins_used(histogram, capacity):
    """How many bins the packing takes, after checking that it holds each piece once."""
    packed = Counter()
    total = 0
    for times, filling in pack_bins(histogram, capacity):
        assert sum(filling) <= capacity and times > 0
        total += times
        for length in filling:
            packed[length] += times
    assert packed == Counter(histogram)
    return total


def exact(pieces, capacity):
    """The fewest bins, by trying every bin for every piece."""
    best = len(pieces)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(pieces):
            best = len(bins)
            return
        for k in {room: k for k, room in enumerate(bins) if room >= pieces[i]}.values():
            place(i + 1, [*bins[:k], bins[k] - pieces[i], *bins[k + 1 :]])
        place(i + 1, [*bins, capacity - pieces[i]])

    place(0, [])
    return best


def test_small_inputs_take_the_fewest_bins():
    rng = random.Random(3)
    for _ in range(400):
        capacity = rng.choice([12, 30, 60])
        pieces = sorted((rng.randint(1, capacity) if rng.random() < 0.3 else rng.randint(capacity // 5, capacity // 2) for _ in range(rng.randint(1, 10))), reverse=True)
        counts = np.bincount(pieces, minlength=capacity + 1)
        found = bins_used(Counter(pieces), capacity)
        assert found == exact(pieces, capacity) >= fewest(counts) and found <= sum(n for n, _ in best_fit(counts))


def test_best_fit_alone_would_miss_this_packing():
    pieces = Counter([26, 27, 27, 28, 28, 29, 32, 35, 39, 39, 45, 45])
    assert sum(n for n, _ in best_fit(np.bincount(list(pieces.elements()), minlength=101))) == 5
    assert bins_used(pieces, 100) == 4


@pytest.mark.parametrize("capacity, bins, parts", [(100, 4, 3), (1024, 12, 3), (1024, 100, 5)])
def test_pieces_that_fill_every_bin_do_so(capacity, bins, parts):
    rng = random.Random(capacity + bins)
    for _ in range(5):
        cuts = [[0, *sorted(rng.sample(range(1, capacity), parts - 1)), capacity] for _ in range(bins)]
        assert bins_used(Counter(b - a for c in cuts for a, b in zip(c, c[1:])), capacity) == bins


def test_counts_may_be_huge():
    assert bins_used({6: 2 * 10**12, 5: 2 * 10**12, 4: 10**12, 2: 2 * 10**12}, 10) == 3 * 10**12
    assert pack_bins({10: 3}, 10) == [(3, [10])] and pack_bins({}, 10) == []


def test_a_filling_that_needs_one_certain_piece_comes_first():
    # Only the piece of 331 makes a sum that isn't a multiple of three.
    counts = np.bincount([*range(15, 334, 3)] * 4 + [331], minlength=1001)
    first = next(f for f in fillings(667, counts, 667) if f)
    assert sum(first) == 667 and 331 in first


def test_a_short_search_loses_bins_but_no_pieces():
    pieces = Counter([26, 27, 27, 28, 28, 29, 32, 35, 39, 39, 45, 45])
    packed = pack_bins(pieces, 100, steps=2)
    assert sum(n for n, _ in packed) == 5 and sum(n * len(f) for n, f in packed) == 12
