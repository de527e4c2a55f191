"""Caller-made aggregates and the heavy-hitters summary."""

import random
from collections import defaultdict

from pulsekit.operators.accumulate import accumulate, heavy_hitters
from pulsekit.plans import traffic
from sparkcheck import data_dir


def test_heavy_hitters_keep_their_error(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["a", "b", None]), f"small{draw.randrange(3000)}" if draw.random() < 0.6 else f"big{draw.randrange(12)}", draw.random() * 10) for _ in range(20_000)]
    totals, sums = defaultdict(float), defaultdict(float)
    for day, item, weight in rows:
        totals[day] += weight
        sums[day, item] += weight
    df = spark.createDataFrame(rows, "day string, item string, weight double").repartition(13)
    got = accumulate(spark, df, ["day"], heavy_hitters("item", "weight", 0.03, 0.004), "item string, weight double, total double", fan=3, held=2).collect()
    found = {(row.day, row.item): row for row in got}
    assert {key for key, weight in sums.items() if weight >= 0.03 * totals[key[0]]} <= found.keys()
    for key, row in found.items():
        total = totals[key[0]]
        assert abs(row.total - total) < 1e-6 * total
        assert sums[key] >= 0.026 * total and -1e-6 <= sums[key] - row.weight <= 0.004 * total


def test_no_rows(spark):
    df = spark.createDataFrame([], "day string, item string, weight double")
    assert accumulate(spark, df, ["day"], heavy_hitters("item", "weight", 0.1, 0.01), "item string, weight double, total double").collect() == []


def test_top_talkers_against_all_sums(spark):
    lines = spark.read.parquet(data_dir("sf0.01") + "/traffic_lines.parquet")
    totals, sums = defaultdict(float), defaultdict(float)
    for (line,) in lines.select("line").collect():
        parts = [part.strip() for part in line.split(",")]
        if len(parts) >= 3 and len(parts[0]) == 12 and parts[0].isdigit() and parts[2].replace(".", "", 1).isdigit():
            totals[parts[0][:8]] += float(parts[2])
            sums[parts[0][:8], parts[1]] += float(parts[2])
    got = {(row.day, row.domain): row for row in traffic.daily_top_talkers(spark, data_dir("sf0.01")).collect()}
    assert {key for key, weight in sums.items() if weight >= 0.01 * totals[key[0]]} <= got.keys()
    assert all(sums[key] >= 0.009 * totals[key[0]] and abs(sums[key] - row.traffic) <= 0.001 * totals[key[0]] for key, row in got.items())
