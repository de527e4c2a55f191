"""Texts that share a footer and nothing else never become one group of candidates."""

import random

import numpy as np

from pulsekit.llm import neardup


def made_up(seed, n):
    return " ".join(f"w{random.Random(seed * 7919 + k).randrange(50_000)}" for k in range(n))


def test_a_shared_footer_links_nothing(spark, monkeypatch):
    footer, crowds = made_up(0, 100), []
    texts = [(i, made_up(i, 150) + " " + footer) for i in range(1, 1501)]
    near = [(2000 + i, texts[i][1].replace(" ", " edit ", 3)) for i in range(0, 40, 2)]
    confirm = neardup.confirm
    monkeypatch.setattr(neardup, "confirm", lambda spark, docs, found, *rest: crowds.append(found.groupBy("component").count()) or confirm(spark, docs, found, *rest))
    docs = spark.createDataFrame(texts + near, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(spark, docs).collect()}
    assert got == {i: i for i, _ in texts} | {i: i - 1999 for i, _ in near}
    assert max(r["count"] for r in crowds[0].collect()) <= 4


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 6000, dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, 6000, dtype=np.uint64)
    for size in (10, 100, 3000):
        for shared, links in ((0.95, True), (0.35, False)):
            own = int(size * (1 - shared) / (1 + shared) + 0.5)
            sets = [np.sort(pool[:size]), np.sort(pool[own : size + own])]
            assert (neardup.alike(np.array([1, 2]), neardup.signatures(sets))[1] == 1) == links
