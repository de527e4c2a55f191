"""The growing filter holds its error far beyond the planned number of items."""

import numpy as np
import pytest

from pulsekit.streaming.novelty import GrowingFilter


@pytest.mark.parametrize("times", [1, 10, 200])
def test_error_stays_bounded(times):
    items = np.random.default_rng(times).integers(0, 1 << 63, (500 * times, 2), dtype=np.uint64)
    known, missed = GrowingFilter(500, 0.01), 0
    for part in np.array_split(items, 23):
        new = ~known.knows(part)
        missed += len(part) - new.sum()
        known.add(part[new])
        known = GrowingFilter(500, 0.01, known.data(), known.held)  # as after a restart
        assert known.knows(part).all()
    assert missed <= 0.015 * len(items) + 3
    assert len(known.data()) <= 10 * len(items) + 2000
