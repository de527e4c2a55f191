"""Delivery through clients that fail."""

import json
import os
import sys

import pytest
from pyspark import cloudpickle

from pulsekit.sinks.live import deliver

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks need the client below
ENTRIES = [("counts", f"f{i}", str(i)) for i in range(40)] + [("other", "f1", "x"), ("counts", "f1", "1")]


class FailingStore:
    """Keeps every entry in a file of its own, and fails halfway through its first ``failures`` calls."""

    def __init__(self, root, failures):
        self.root, self.failures = root, failures

    def put(self, name, entries):
        tried = os.path.join(self.root, "tried")
        with open(tried, "a") as out:
            out.write("x")
        fails = os.path.getsize(tried) <= self.failures
        for key, value in entries[: len(entries) // 2 if fails else None]:
            with open(os.path.join(self.root, f"{name}-{key}.json"), "w") as out:
                json.dump(value, out)
        if fails:
            raise ConnectionError("the store went away")


def stored(root):
    return {path.stem: json.loads(path.read_text()) for path in root.glob("*.json")}


def test_failed_batches_are_sent_again(spark, tmp_path):
    (tmp_path / "untouched-a.json").write_text('"old"')
    root, rows = str(tmp_path), spark.createDataFrame(ENTRIES, "name string, id string, value string").repartition(3)
    want = {f"{name}-{key}": value for name, key, value in ENTRIES} | {"untouched-a": "old"}
    for _ in range(2):
        deliver(rows, lambda: FailingStore(root, 2), batch=7, pause_s=0)
        assert stored(tmp_path) == want


def test_a_client_that_keeps_failing_fails_the_job(spark, tmp_path):
    root, rows = str(tmp_path), spark.createDataFrame(ENTRIES, "name string, id string, value string")
    with pytest.raises(Exception, match="the store went away"):
        deliver(rows, lambda: FailingStore(root, 10**9), attempts=2, pause_s=0)
