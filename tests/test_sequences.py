"""Step sequences and as-of lookups against plain loops over small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from pulsekit.operators.asof import latest_as_of
from pulsekit.operators.sequence import match_steps


def plain_matches(rows, steps, within, forbidden):
    """Every way back from each completing row, tried one row at a time."""
    for user in {row[0] for row in rows}:
        mine = sorted((row for row in rows if row[0] == user), key=lambda row: row[1:3])
        for i, row in enumerate(mine):
            if row[3] != steps[-1][0]:
                continue
            run = []
            for other in reversed(mine[:i]):
                if other[3] == steps[-1][0] or (forbidden and other[3] == forbidden) or row[1] - other[1] >= within:
                    break
                run.insert(0, other)
            left = [kind for kind, times in steps[:-1] for _ in range(times)]
            for other in run:  # taking each step as early as possible finds a match if there is one
                if left and other[3] == left[0]:
                    left.pop(0)
            if not left:
                first = [other[1] for other in run if other[3] == steps[0][0]]
                yield (*row, min(first), len(first))


@pytest.mark.parametrize("steps,within,forbidden", [
    ([("a", 3), ("b", 1)], 20, None), ([("a", 2), ("b", 2), ("c", 1)], 40, "x"), ([("a", 1), ("b", 1), ("c", 1), ("d", 1)], 60, None)])
def test_step_sequences(spark, steps, within, forbidden):
    draw = random.Random(3)
    rows = [(draw.choice("uuuvw"), draw.randrange(1500), seq, draw.choice(["a", "a", "b", "c", "d", "x", "other", None])) for seq in range(1500)]
    df = spark.createDataFrame(rows, "user string, time long, seq long, kind string")
    got = match_steps(df, ["user"], ["time", "seq"], [(f"kind = '{kind}'", times) for kind, times in steps], within,
                      f"kind = '{forbidden}'" if forbidden else None)
    want = sorted(plain_matches(rows, steps, within, forbidden))
    assert want and sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("before", [False, True])
def test_version_valid_at_each_row(spark, before):
    draw = random.Random(4)
    versions = [(draw.choice(["hot", "hot", "b", None]), draw.randrange(1000), seq, f"v{seq}") for seq in range(300)]
    rows = [(i, draw.choice(["hot", "hot", "b", "unknown", None]), draw.choice([*range(0, 1000, 7), None])) for i in range(600)]
    got = latest_as_of(spark.createDataFrame(rows, "n int, key string, at long"), "at",
                       spark.createDataFrame(versions, "key string, since long, seq long, name string"), "since", "seq", "key", ["name"], 50, before)
    want = set()
    for n, key, at in rows:
        known = [v for v in versions if key and at is not None and v[0] == key and (v[1] < at if before else v[1] <= at)]
        best = max(known, key=lambda v: v[2], default=(None,) * 4)
        want.add((n, key, at, best[2], best[3]))
    assert set(map(tuple, got.collect())) == want and got.count() == len(rows)
    assert got.where(F.col("key").isNull() & F.col("seq").isNotNull()).isEmpty()
