"""A copy taken while the table changes leads to the table's rows, whatever the ranges and moments."""

import random

import pytest

from pulsekit.operators.snapshot import KeyRange, copy_while_changing
from pulsekit.session import work_dir


@pytest.mark.parametrize("borders,marks", [(["c"], [0, 40, 41]), (["b", "d", "f"], [0, 10, 10, 60, 100]), ([], [0, 0])])
def test_feed_leads_to_the_current_rows(spark, borders, marks):
    draw = random.Random(len(borders))
    log = [(draw.choice("abcdefg"), seq, draw.random() < 0.3, f"v{seq}") for seq in range(1, 101)]
    state = lambda key, seq: max((t for t in log if t[0] == key and t[1] <= seq), key=lambda t: t[1], default=(key, 0, True, None))
    touches = spark.createDataFrame(log, "id string, seq long, deleted boolean, name string")
    ranges = [KeyRange(low, high, begun, ended) for low, high, begun, ended in zip([None, *borders], [*borders, None], marks, marks[1:])]
    reads = []

    def read_range(part):
        reads.append(part)
        if len(reads) == 2:
            raise ConnectionError("the copy was stopped")
        now = [state(key, draw.randint(part.begun, part.ended)) for key in "abcdefg" if (part.low or "") <= key < (part.high or "z")]
        return spark.createDataFrame([(key, name) for key, _, deleted, name in now if not deleted], "id string, name string")

    root = work_dir(spark, "test_snapshot")
    copy = lambda: copy_while_changing(spark, read_range, ranges, touches, "id", ["name"], root)
    if len(ranges) > 1:
        with pytest.raises(ConnectionError):
            copy()
    feed = copy().collect()
    assert reads.count(ranges[0]) == 1  # the finished range isn't read again
    rows = {}
    for row in sorted(feed, key=lambda row: row.seq):
        rows[row.id] = row.name if row.op != "DELETE" else None
    assert {key: name for key, name in rows.items() if name} == {key: state(key, 100)[3] for key in "abcdefg" if not state(key, 100)[2]}
    assert len({(row.id, row.seq) for row in feed}) == len(feed)
