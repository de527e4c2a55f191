"""Collocations against counting every phrase in Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pulsekit.llm import collocations

DOCS = "doc_id long, text string, lang string, chunk string, f int, phrase string"


def plain(rows, least, top, percent):
    counts, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    phrases = {key: a for key, a in counts.items() if len(key) > 2 and a >= least}
    covered = set()
    for (lang, *words), f in phrases.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner = (lang, *words[i:i + n])
                if 100 * f >= percent * phrases[inner]:
                    covered.add(inner)
    out = []
    for key in phrases.keys() - covered:
        lang, *words = key
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        left, right = min(cuts, key=lambda cut: 2000000 * phrases[key] // sum(cut))
        out.append((lang, " ".join(words), phrases[key], left, right, total[lang], 2000000 * phrases[key] // (left + right)))
    out.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    places = Counter()
    for row in out:
        places[row[0]] += 1
        if places[row[0]] <= top:
            yield (row[0], places[row[0]], *row[1:])


def made_rows():
    """Made-up texts: repeated passages, control characters, odd spacing, one word over and over."""
    draw = random.Random(5)
    words = ["New", "York", "city", "of", "the", "é", "É", "a\x01", "a", "b\x00c", "ｗ", "x" * 3000]
    texts = [" ".join(draw.choices(words, weights=range(12, 0, -1), k=draw.randrange(60))) for _ in range(120)]
    texts += ["The quick brown fox, jumps\tover  the lazy dog. " * 3 + "New York!" for _ in range(20)]
    texts += ["echo " * 5000, None, "", " \t.\n", "one\x0btwo\x0cthree", ". ".join(["In the end"] * 40)]
    return [(i, text, [None, "en", "und", "d\te"][i % 4], "clash", 1, "clash") for i, text in enumerate(texts)]


def test_collocations_equal_plain_counting(spark):
    rows = made_rows()
    for least, top, percent in ((3, 2000, 80), (10, 7, 30)):
        got = collocations.collocations(spark, spark.createDataFrame(rows, DOCS).repartition(5), least, top, percent).collect()
        assert sorted(map(tuple, got)) == sorted(plain(rows, least, top, percent))


def test_without_rows_or_frequent_phrases(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], DOCS)).collect() == []
    assert collocations.collocations(spark, spark.createDataFrame(made_rows()[:2], DOCS)).where(F.col("a") < 30).collect() == []


def test_chunks_hold_every_phrase_once():
    words = [str(i * i % 97) for i in range(3000)]
    got = Counter()
    for chunk in collocations.chunks(" ".join(words).encode()):
        own, following = (part.split() for part in chunk.decode().split("\t"))
        got.update(tuple((own + following)[i:i + 4]) for i in range(len(own)))
    assert got == Counter(tuple(words[i:i + 4]) for i in range(len(words)))
