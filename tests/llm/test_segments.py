"""Maximal scoring segments against their definition."""

import random
import time

from pulsekit.llm.toxicity import DRIFT, segments


def by_definition(scores, start=0):
    """The best segment, then the same to its left and right."""
    best, first, last, total, low, low_at = 0.0, None, None, 0.0, 0.0, 0
    for i, score in enumerate(scores):
        total += score
        if total - low > best:
            best, first, last = total - low, low_at, i
        if total < low:
            low, low_at = total, i + 1
    if first is None:
        return []
    return (by_definition(scores[:first], start) + [(start + first, start + last, best)]
            + by_definition(scores[last + 1:], start + last + 1))


def test_segments_are_all_maximal_ones():
    draw = random.Random(6)
    for _ in range(300):
        scores = [draw.random() * draw.choice([0.1, 1, 3]) if draw.random() < 0.15 else -DRIFT for _ in range(draw.randrange(1, 250))]
        places = [i for i, score in enumerate(scores) if score > 0]
        got = segments(places, [scores[i] for i in places])
        want = by_definition(scores)
        assert [row[:2] for row in got] == [row[:2] for row in want]
        assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(got, want))


def test_time_grows_with_the_hits():
    start = time.perf_counter()
    for gap in (1, 100, 1000):  # close together, far apart
        assert segments(range(0, 200_000 * gap, gap), [2.5] * 200_000)
    assert time.perf_counter() - start < 5
