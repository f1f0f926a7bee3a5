"""The search for packings finds sequences that fitting pieces one by one misses."""

from __future__ import annotations

import numpy as np

from matchlens.llm import packing


def test_search_packs_far_better_than_best_fit():
    # Made-up pieces that fill 300 sequences exactly, three in each.
    rng = np.random.default_rng(1)
    lengths = []
    for _ in range(300):
        long = int(rng.integers(780, 1000))
        short = int(rng.integers(512, (2048 - long) // 2))
        lengths += [long, short, 2048 - long - short]
    first = packing.evolve(lengths, [], 2048, seed=5, generations=0)
    assigned = packing.evolve(lengths, [], 2048, seed=5)
    assert np.bincount(assigned, lengths).max() <= 2048
    assert len(assigned) == 900 and np.bincount(assigned).min() > 0
    spare = lambda sequences: sequences.max() + 1 - 300
    assert spare(assigned) * 2 < spare(first)
