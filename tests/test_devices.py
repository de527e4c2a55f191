"""Delay percentiles, sessions under late rows, broker settings and records, and arriving traffic files."""

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsekit.operators.enrich import narrowest_block
from pulsekit.plans import devices
from pulsekit.plans.common import events
from pulsekit.streaming.broker import message_rows, read_settings, topics_of
from pulsekit.streaming.keyed import device_sessions, flag_unseen, merge_sessions
from pulsekit.streaming.sources import file_stream
from pulsekit.streaming.traffic import hourly_traffic, start_hourly_traffic
from sparkcheck import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delay_percentiles_lie_at_their_rank(spark, folder):
    rows = events(spark, data_dir(folder), keep=["msg_time"]).where("time > 0").select(
        F.date_format("msg_time", "yyyyMMdd"), "event", F.unix_millis("msg_time") - F.col("time")).collect()
    groups = {}
    for day, event, delay in rows:
        groups.setdefault((day, event), []).append(delay)
    found = devices.event_delay_profile(spark, data_dir(folder)).collect()
    assert len(found) == len(groups)
    for r in found:
        delays = groups[r.day, r.event]
        assert (r.events, r.max_delay) == (len(delays), max(delays))
        for percent, value in ((50, r.p50), (95, r.p95), (99, r.p99)):
            assert value in delays
            assert 100 * sum(d < value for d in delays) <= (percent + 0.5) * len(delays)
            assert 100 * sum(d <= value for d in delays) >= (percent - 0.5) * len(delays)


@given(st.lists(st.lists(st.integers(0, 300), max_size=8), max_size=5))
def test_sessions_do_not_depend_on_batches(batches):
    open_sessions = []
    for batch in batches:
        open_sessions = merge_sessions(open_sessions + [(t, t, 1) for t in batch], 10)
    assert open_sessions == merge_sessions([(t, t, 1) for batch in batches for t in batch], 10)


def test_narrowest_block(spark):
    blocks = [(1, 0, 2**32 - 1), (2, 1000, 5000), (3, 4000, 4095), (4, 4000, 4095), (5, 4096, 4096), (6, 4090, 4100)]
    table = spark.createDataFrame(blocks, "network_id long, ip_from long, ip_to long")
    asked = [0, 999, 1000, 4000, 4090, 4095, 4096, 4100, 4101, 5001, 2**32 - 1]
    found = narrowest_block(spark.createDataFrame([(n,) for n in asked], "n long"), "n", table, ["network_id"])
    want = {n: min((b - a, i) for i, a, b in blocks if a <= n <= b)[1] for n in asked}
    assert {r.n: r.network_id for r in found.collect()} == want


def test_addresses_are_looked_up_once_per_block_size(spark):
    table = spark.createDataFrame([(1, 0, 255), (2, 256, 511), (3, 0, 65535)], "network_id long, ip_from long, ip_to long")
    found = narrowest_block(spark.createDataFrame([(7,)], "n long"), "n", table, ["network_id"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "explode([8,16])" in plan
    assert [tuple(r) for r in found.collect()] == [(7, 1)]


def test_broker_settings(tmp_path):
    path = tmp_path / "feed.properties"
    path.write_text("# feed\nbootstrap.servers = one:1,two:2\nkafka.input.topics=north, south\n")
    settings = read_settings(str(path))
    assert topics_of(settings) == ["north", "south"]
    assert (settings["bootstrap.servers"], settings["group.id"], settings["auto.offset.reset"]) == ("one:1,two:2", "test1", "earliest")
    path.write_text("bootstrap.servers=one:1\n")
    with pytest.raises(ValueError, match="kafka.input.topics"):
        read_settings(str(path))


def test_broker_records_keep_null_and_empty_apart(spark):
    at = datetime(2031, 4, 5, tzinfo=timezone.utc)
    records = spark.createDataFrame([("north", 2, 7, at, None, bytearray(b"")), ("north", 2, 8, at, bytearray("é".encode()), None)],
                                    "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    assert [(r.id, r.msg_key, r.value) for r in message_rows(records).collect()] == [("north_2_7", None, ""), ("north_2_8", "é", None)]


def test_arriving_traffic_files(spark, tmp_path):
    source, root = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()

    def run():
        lines = file_stream(spark, str(source), "value string", "text", 1, lineSep="\n")
        start_hourly_traffic(lines, root, str(tmp_path / "checkpoint")).awaitTermination()

    (source / "a.log").write_bytes(b"203104051230,shop.test,4\n203104051259, shop.test ,2.5\r\nbad line\n")
    run()
    (source / "b.log").write_bytes(b"203104051200,shop.test,1\n20310405,shop.test,9\n203104051300,shop.test,3\n")
    run()
    got = {(r.hour, r.domain, r.lines, r.traffic) for r in hourly_traffic(spark, root).collect()}
    assert got == {("2031040512", "shop.test", 3, 7.5), ("2031040513", "shop.test", 1, 3.0)}
    assert {r.value for r in spark.read.parquet(root + "/rejects").collect()} == {"bad line", "20310405,shop.test,9"}


def test_first_seen_rows_pass_on_as_they_come():
    """Repeats don't wait for the end of their group, and the earliest row of each id is flagged in whatever order they come."""
    places = np.random.default_rng(3).permutation(4000)
    rows = pd.DataFrame({"place": places, "_h1": places % 40 * 7919, "_h2": places % 40 * 104729 + 1, "new": 0})
    taken = []
    batches = (taken.append(i) or rows[i:i + 100] for i in range(0, 4000, 100))
    known, done, most_held = np.zeros(1000, np.uint8), [], 0
    for part in flag_unseen(batches, known, 8000, 5, ["place"], "new"):
        done.append(part)
        most_held = max(most_held, 100 * len(taken) - sum(map(len, done)))
    got = pd.concat(done)
    assert most_held <= 40 + 100
    assert sorted(got["place"]) == list(range(4000))
    assert sorted(got.loc[got["new"] == 1, "place"]) == list(range(40))
    again = pd.concat(flag_unseen(iter([rows]), known, 8000, 5, ["place"], "new"))
    assert len(again) == 4000 and not again["new"].any()
