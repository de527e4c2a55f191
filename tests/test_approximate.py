"""Approximate jobs stay inside their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from sparkcheck import data_dir, duck
from pulsekit.operators.firsts import bloom_parameters, flag_first_seen, flag_first_seen_approx
from pulsekit.plans import app_events


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_daily_active_devices_error(spark, folder):
    base = data_dir(folder)
    got = {(r.day, r.os): r.devices for r in app_events.approx_daily_active_devices(spark, base).collect()}
    exact = {(d, o): n for d, o, n in duck(base).execute(app_events.EXACT_DAILY_ACTIVE_DEVICES_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2 if n < 40 else 0), (k, got[k], n)


def test_bloom_parameters():
    bits, hashes = bloom_parameters(1_000_000, 0.03)
    assert 7_000_000 < bits < 7_500_000 and hashes == 5


def test_bloom_first_seen_bounds(spark):
    # Many devices per type and a tiny filter, so false positives actually occur.
    rows = [(f"t{i % 3}", f"d{(i * 7919) % 5000}", i % 2, i) for i in range(20000)]
    df = spark.createDataFrame(rows, "type string, device string, nu2 int, o long")
    exact = {r.o: r.nu2 for r in flag_first_seen(df, ["type"], "device", ["o"], "nu2").collect()}
    approx = {r.o: r.nu2 for r in flag_first_seen_approx(df, ["type"], "device", ["o"], "nu2",
                                                          capacity=2000, fpp=0.03, buckets=4).collect()}
    parsed = {r[3]: r[2] for r in rows}
    firsts = {o for o in exact if exact[o] == 1 and parsed[o] == 0}
    assert approx.keys() == exact.keys()
    for o, v in approx.items():
        if o not in firsts and v == 1:
            assert parsed[o] == 1 or exact[o] == 1
    misses = sum(1 for o in firsts if approx[o] != 1)
    assert misses <= 0.2 * len(firsts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_seen_approx_job(spark, folder):
    base = data_dir(folder)
    approx = app_events.first_seen_device_flags_approx(spark, base)
    parsed = app_events.startups(spark, base, keep=["msg_time"]).select("id", F.col("nu2").alias("p"))
    joined = approx.join(parsed.dropDuplicates(["id"]), "id")
    assert joined.count() == approx.count()
    exact = app_events.first_seen_device_flags(spark, base)
    assert approx.count() == exact.count()
