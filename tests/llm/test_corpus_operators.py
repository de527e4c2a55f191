"""Corpus operators against brute force, exact round trips and held-out labels, on small and odd rows."""

import math
import os
import random
import zlib
from collections import Counter
from importlib.resources import files as package_files

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pulsekit.llm import factorisation, language_model, licences, mixing, neardup, packing, perspectives, rules, toxicity, vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, component string"
# Made-up words for the tests.
WORDS = [a + b for a in "ba ke li mo nu ra so ti vu za".split() for b in "ban kel lim mor nus rat son tir vul zax".split()]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows():
    base = prose(1, 300)
    texts = {1: base, 2: base, 3: base.replace("baban", "xx", 1), 4: None, 5: "", 6: " \n\t ", 7: "one", 8: "One", 9: prose(2, 4000),
             10: "é ü a", 11: "x" * 50_000, 12: "a  b\n\n c\n", 13: "same line\nsame line\n" * 20, 14: prose(3, 25) + " " + prose(3, 25)}
    return [(i, t, None if i == 3 else "en", None if i % 3 == 0 else f"s{i % 2}", None, "clash", "clash") for i, t in texts.items()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS)


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_near_duplicates_equal_brute_force(spark, docs):
    more = [(100 + i, " ".join(w if random.Random(i * 999 + k).random() > i % 7 / 60 else "edit" for k, w in enumerate(prose(i // 7, 60).split())), *[None] * 5) for i in range(70)]
    got = {r.doc_id: r for r in neardup.near_duplicates(spark, docs.union(spark.createDataFrame(more, DOCS)), size=4).collect()}
    sets = {}
    for i, text, *_ in rows() + more:
        w = words((text or "").lower() if (text or "").isascii() else text)
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    reach = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    reach[a] = min(reach[a], reach[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), reach[i], reach[i] == i) for i, s in sets.items()}


def test_text_probability_equals_the_formula(spark, docs):
    got = {r.doc_id: r for r in language_model.score_texts(spark, docs, F.col("doc_id") != 14).collect()}
    tokens = {i: [w.lower() if w.isascii() else w for w in words(t)] + [None] for i, t, *_ in rows()}
    one, two = Counter(), Counter()
    for i, ws in tokens.items():
        if i != 14:
            one.update(ws)
            two.update(zip(ws, ws[1:]))
    total, prior = sum(one.values()), language_model.PRIOR
    chance = lambda w: (one[w] + 1) / (total + len(one) + 1)
    for i, ws in tokens.items():
        later = [math.log10((two[a, b] + prior * chance(b)) / (one[a] + prior)) for a, b in zip(ws, ws[1:])]
        assert got[i].score == pytest.approx(math.log10(chance(ws[0])) + sum(later))
        assert got[i].base_score == pytest.approx(sum(math.log10(chance(w)) for w in ws))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(one[w] > 0 for w in ws), total)


def test_packing_gives_every_id_back(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_documents(docs.repartition(2), packing.default_tokenizer()).collect()
    for i, text, *_ in rows():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0] and own[0].doc_tokens == len(ids)
    short = 0
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        short += sum(p.length for p in own) not in (256, 512, 1024)
    assert short <= 2


def test_mix_meets_each_target(spark, docs):
    got = mixing.mix_sources(spark, docs).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(words(t)) for i, t, *_ in rows()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 1 and targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    assert sorted(map(str, mixing.mix_sources(spark, docs.repartition(3)).collect())) == sorted(map(str, got))
    mixed = mixing.take_mixed(spark, docs)
    assert mixed.columns == docs.columns and sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_mix_takes_repeated_and_unnamed_rows_as_planned(spark):
    table = [(i, prose(i or k, 50), "en", f"s{k % 2}", *[None] * 3) for k, i in enumerate([1, 2, 3, 3, 3, 4, None, None])]
    docs = spark.createDataFrame(table, DOCS)
    planned = Counter()
    for r in mixing.mix_sources(spark, docs).collect():
        planned[r.doc_id] += r.taken
    mixed = Counter()
    for r in mixing.take_mixed(spark, docs).collect():
        mixed[r.doc_id] += len(words(r.text))
    assert mixed == +planned and mixed[None] > 0
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, None: 2}


def test_shares_rise_to_one_level(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 90)], "source string, source_size long")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sizes).collect()} == {"a": 42.5, "b": 30.0, None: 127.5}


def test_rule_counts_equal_brute_force(spark, docs):
    for r in rules.judge(spark, docs).collect():
        text = dict((i, t) for i, t, *_ in rows())[r.doc_id] or ""
        w, seen, covered = words(text), {}, set()
        for k in range(len(w) - 7):
            seen.setdefault(tuple(w[k:k + 8]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                covered |= {p for k in places for p in range(k, k + 8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_junk_never_sets_the_standard(spark):
    # Made-up junk: a language of nothing else, and one where half of the texts are junk.
    junk = [(i, " ".join(w + "%$#"[k % 3] * 3 for k, w in enumerate(prose(i, 60).split())), "fr" if i < 3 else "en", *[None] * 4) for i in range(13)]
    good = [(100 + i, f"{prose(i, 60).capitalize()}.", "en", *[None] * 4) for i in range(10)]
    assert {r.doc_id for r in rules.judge(spark, spark.createDataFrame(junk + good, DOCS)).collect() if r.kept} == {i for i, *_ in good}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    table = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(400, 24)))] + [(400, [0.0] * 24), (401, None), (402, [float("nan")] * 24), (403, []), (None, [1.0] * 24)]
    table += [(500 + i, table[7][1]) for i in range(9)] + [(7, table[7][1])]
    got = vectors.nearest(spark, spark.createDataFrame(table, "vec_id long, vector array<double>"), F.col("vec_id") % 7 == 0).collect()
    usable = {i: np.array(v) for i, v in table if i is not None and v and np.isfinite(v).all() and any(v)}
    hits = 0
    for query in (i for i in usable if i % 7 == 0):
        score = {i: usable[query] @ v / np.linalg.norm(v) / np.linalg.norm(usable[query]) for i, v in usable.items() if i != query}
        best = sorted(score, key=lambda i: (-round(score[i], 12), i))[:5]
        own = [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])]
        hits += own == best
    assert hits >= 0.98 * len({r.query_id for r in got}) and len(got) == 5 * sum(i % 7 == 0 for i in usable)


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."), ("a/b/c/d.py", "code"),
             ("a/e.py", None), ("a/b/f.py", "text\nLicensed under CC BY-NC 4.0.\ntext"), ("g.py", ""), (None, "x"), ("a/e.py", "again")]
    got = Counter((r.path, r.licence, r.stated_in) for r in licences.scan_licences(spark, spark.createDataFrame(files, "path string, text string")).collect())
    assert got == Counter({("a/LICENSE", "MIT", "a/LICENSE"): 1, ("a/b/LICENSE", "Apache-2.0", "a/b/LICENSE"): 1, ("a/b/c/d.py", "Apache-2.0", "a/b"): 1,
                           ("a/e.py", "MIT", "a"): 2, ("a/b/f.py", "CC-BY-NC-4.0", "a/b/f.py"): 1, ("g.py", None, None): 1, (None, None, None): 1})


def test_headers_and_licence_texts_are_found(spark):
    full = {name: (package_files("pulsekit.llm") / "licence_texts" / f"{name}.txt").read_text() for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "MPL-2.0")}
    gnu = ("# Some tool\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU{} General Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.\n#\n# This program is distributed in the hope that it will be useful,\n"
           "# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.\n\nimport tool\nprint(tool.run(1))\n")
    texts = [(name, "Copyright (c) 2001 Some Body\n\n" + text) for name, text in full.items()] + [("MIT", full["MIT"].split("\n", 1)[1])]
    texts += [("GPL-3.0", gnu.format("", 3)), ("GPL-2.0", gnu.format("", 2)), ("AGPL-3.0", gnu.format(" Affero", 3)), ("MIT", "// SPDX-License-Identifier: MIT\nint main() {}"),
              ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-only */"), ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
              ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."), (None, "Mit.\nder und mit"), (None, "The driver lost his licence and the permission to park.")]
    files = spark.createDataFrame([(f"{k}/COPYING", text) for k, (_, text) in enumerate(texts)] + [("0/a/code.py", "x = 1")], "path string, text string")
    got = {r.path: r.licence for r in licences.scan_licences(spark, files).collect()}
    assert got == {f"{k}/COPYING": name for k, (name, _) in enumerate(texts)} | {"0/a/code.py": "MIT"}


def test_each_speaker_learns_own_turns(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi!"), (1, 2, "bob", "Hello."), (1, 2, "bob", "Hello."), (1, 70, "ann", None), (2, None, None, "?"), (3, 0, "system", "Alone")]
    got = perspectives.rotate_speakers(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    learnt = {(r.conv_id, r.speaker, r.part): [r.text[a:b] for a, b in r.loss] for r in got}
    assert learnt == {(1, "ann", 0): ["Hi!<|im_end|>"], (1, "bob", 0): ["Hello.<|im_end|>"], (1, "ann", 1): ["<|im_end|>"], (1, "bob", 1): [], (2, "unknown", 0): ["?<|im_end|>"]}
    assert next(r.text for r in got if (r.speaker, r.part) == ("bob", 0)) == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi!<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n")


def test_classifiers_find_held_out_texts(spark):
    # Made-up insults and junk.
    table = [(i, prose(i, 80) + (" vile grub vile worm" if i % 4 == 0 else ""), *[None] * 5) for i in range(600)]
    table = [(i, t.replace(" ", "%% ") if i % 5 == 0 else t, *rest) for i, t, *rest in table]
    docs = spark.createDataFrame(table + [(900, None, *[None] * 5), (901, "", *[None] * 5)], DOCS)
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 0
    for score, bad in ((toxicity.score_toxicity, lambda i: i % 4 == 0), (factorisation.score_quality, lambda i: i % 5 != 0)):
        labels = spark.createDataFrame([(i, int(bad(i))) for i in range(600)] + [(1, None)], "doc_id long, label int")
        got = {r.doc_id: r.score for r in score(spark, docs, labels).collect()}
        assert len(got) == 602 and all(0 <= x <= 1 for x in got.values())
        assert np.mean([(got[i] >= 0.5) == bad(i) for i in range(600) if held_out(i)]) > 0.95


def test_toxic_passages_are_found_in_long_texts(spark):
    # Made-up insults; some clean texts have one of their words.
    table = [(i, prose(i, 80) + (" vile grub vile worm" if i % 4 == 0 else " grub" if i % 16 == 1 else ""), *[None] * 5) for i in range(600)]
    long = [(1000 + i, prose(i, 25_000) + (" vile grub vile worm " if i % 2 else " ") + prose(-i, 25_000), *[None] * 5) for i in range(6)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, label int")
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(spark, spark.createDataFrame(table + long, DOCS), labels).collect()}
    assert [got[i] for i, *_ in long] == [False, True] * 3


def test_segments_join_where_that_raises_the_score():
    assert toxicity.segments([0, 1, 50, 500], [3.0, 2.0, 4.0, 1.0]) == [(0, 50, pytest.approx(9 - 48 * toxicity.DRIFT)), (500, 500, 1.0)]


def test_empty_tables_give_no_rows(spark, docs):
    empty = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, label int")
    for found in (neardup.near_duplicates(spark, empty), language_model.score_texts(spark, empty, F.lit(True)), packing.pack_documents(empty, packing.default_tokenizer()),
                  mixing.mix_sources(spark, empty), rules.judge(spark, empty), toxicity.score_toxicity(spark, empty, labels), factorisation.score_quality(spark, empty, labels),
                  vectors.nearest(spark, spark.createDataFrame([], "vec_id long, vector array<double>"), F.lit(True)), licences.scan_licences(spark, spark.createDataFrame([], "path string, text string")),
                  perspectives.rotate_speakers(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert found.count() == 0


def test_pipeline_runs_on_odd_rows(spark):
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).count() > 0


def test_pipeline_ends_with_token_ids(spark, docs):
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert pieces and all(len(p.ids) == 4 * p.length for p in pieces)
