"""Toxic passages as maximum-scoring segments of token log-odds, with extreme-value calibration."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.labelled import learn, learning_fold
from pulsekit.llm.words import Words, text_runs, words_of
from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

#: Labelled texts that the model learns from at most.
SAMPLE = 12_000
#: A token shows itself as a whole and by its first bytes, so that endings don't hide it.
PREFIXES = (3, 4, 5, 6, 7, 8, 9, 10, 12)
#: Strength of the Dirichlet prior, in sightings, and the least certainty and log-odds that count.
PRIOR, LEAST_Z, LEAST_ODDS = 1.0, 4.3, 2.5
#: Words of the long clean texts that tell how strong a segment chance can make there.
LONG_TEXT = 20_000
#: What a token without evidence takes from a segment.
DRIFT = 0.05
_BITS = 20


def views(words: Words) -> Iterator[np.ndarray]:
    """Hashes of whole tokens, then of their prefixes, told apart by length."""
    yield words.hashes
    for n in PREFIXES:
        found = words.prefix_hashes(n)
        yield np.where(found == 0, found, found + np.uint64(n))


def log_odds(shown: np.ndarray, hidden: np.ndarray, n_shown: int, n_hidden: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of a token in toxic against other texts under a Dirichlet prior, and how sure they are.

    The prior spreads ``PRIOR`` sightings over the two sides as the texts are.  The second value is
    the signed root of the likelihood ratio, in standard deviations; it also holds for tokens that
    one side lacks.
    """
    share = n_shown / max(1, n_shown + n_hidden)
    odds = np.log((shown + PRIOR * share) / (n_shown + PRIOR)) - np.log((hidden + PRIOR * (1 - share)) / (n_hidden + PRIOR))
    expected = (shown + hidden) * share
    gain = shown * np.log(shown / np.maximum(expected, 1e-9)) + np.where(hidden > 0, hidden * np.log(np.maximum(hidden, 1) / np.maximum(shown + hidden - expected, 1e-9)), 0)
    return odds, np.sign(odds) * np.sqrt(2 * np.maximum(0, gain))


class TokenScores:
    """Tokens that speak for toxicity, by sorted hash; a bit table rules out nearly all others at once."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        self.keys, self.weights = np.r_[keys, np.uint64(2**64 - 1)], np.r_[weights, 0.0]
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[keys >> np.uint64(64 - _BITS)] = True

    def of(self, words: Words) -> np.ndarray:
        best = np.zeros(len(words.hashes))
        for view in views(words):
            some = np.flatnonzero(self.maybe[view >> np.uint64(64 - _BITS)])
            place = np.searchsorted(self.keys, view[some])
            best[some] = np.maximum(best[some], np.where(self.keys[place] == view[some], self.weights[place], 0.0))
        return best


def segments(places: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first token, last token, score) in one scan.

    ``places`` are the tokens with a positive score; each token between takes ``DRIFT``.  A
    candidate joins earlier ones as long as that raises the score, so none can be extended.
    """
    # First and last token, the sums before the candidate and at its end, and the nearest earlier candidate
    # that starts from a lower sum.  Following these leaps over all others, so each is passed once.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total -= DRIFT * (place - last - 1)
        left, first, total, last = total, place, total + score, place
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, left = found[lower][0], found[lower][2]
            del found[lower:]
        found.append((first, place, left, total, lower))
    return [(first, end, right - left) for first, end, left, right, _ in found]


def passages(words: Words, tokens: TokenScores) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first token, last token, score) of every maximal segment."""
    scores = tokens.of(words)
    hits = np.flatnonzero(scores)
    text = np.searchsorted(words.firsts, hits, "right") - 1
    borders = np.flatnonzero(np.r_[True, text[1:] != text[:-1], True]) if len(hits) else [0]
    rows = [(text[a], *segment) for a, b in zip(borders[:-1], borders[1:])
            for segment in segments((hits[a:b] - words.firsts[text[a]]).tolist(), scores[hits[a:b]].tolist())]
    texts, firsts, lasts, found = zip(*rows) if rows else ((), (), (), ())
    return np.array(texts, int), np.array(firsts, int), np.array(lasts, int), np.array(found, float)


def evidence(n_texts: int, counts: np.ndarray, text: np.ndarray, score: np.ndarray, scale: float, rate: float, strong: float, usual: float) -> np.ndarray:
    """Log of how much rarer a text's segments are than chance: the sum over its significant ones.

    In texts that aren't toxic a segment of score s or more turns up ``rate * tokens *
    exp(-scale * s)`` times, as extreme-value theory has it for best segments.  One above
    ``strong`` hardly turns up in long clean texts either, so it counts as in a text of
    ``usual`` length at most, however much surrounds it.
    """
    tokens = np.where(score > strong, np.minimum(counts[text], usual), counts[text])
    rarity = scale * score - np.log(rate * np.maximum(1, tokens))
    return np.log1p(np.bincount(text, np.maximum(0, rarity), n_texts))


def strongest_by_chance(best: np.ndarray, counts: np.ndarray) -> float:
    """The score that one in twenty long texts exceeds, joined from clean texts with these best scores and lengths."""
    if not len(best):
        return np.inf
    long = np.cumsum(counts) // LONG_TEXT
    return float(np.quantile(np.maximum.reduceat(best, np.flatnonzero(np.r_[True, long[1:] != long[:-1]])), 0.95))


def fit(sample: pa.Table) -> bytes:
    """Token log-odds, the extreme-value law of clean texts, and the slope from evidence to chance."""
    labels = sample["label"].to_numpy() if len(sample) else np.zeros(0, int)
    runs = [(row, data, offsets) for row, data, offsets in text_runs(sample["text"].chunk(0))] if len(sample) else []
    toxic = [[] for _ in range(len(PREFIXES) + 1)]
    pick = lambda view, words, row, label: np.unique(np.stack([words.texts[k := (labels[row + words.texts] == label) & (view != 0)].astype(np.uint64), view[k]], axis=1), axis=0)[:, 1]
    for row, data, offsets in runs:
        words = words_of(data, offsets)
        for kept, view in zip(toxic, views(words)):
            kept.append(pick(view, words, row, 1))
    keys, shown = np.unique(np.concatenate([x for kept in toxic for x in kept] or [np.zeros(0, np.uint64)]), return_counts=True)
    keys, shown = keys[shown >= 3], shown[shown >= 3]
    hidden = np.zeros(len(keys), np.int64)
    for row, data, offsets in runs if len(keys) else []:
        words = words_of(data, offsets)
        for view in views(words):
            view = np.where(keys[np.minimum(np.searchsorted(keys, view), len(keys) - 1)] == view, view, np.uint64(0))
            hidden += np.bincount(np.searchsorted(keys, pick(view, words, row, 0)), minlength=len(keys))
    n_toxic = int((labels == 1).sum())
    odds, z = log_odds(shown, hidden, n_toxic, len(labels) - n_toxic)
    strong = (z >= LEAST_Z) & (odds > LEAST_ODDS)
    tokens = TokenScores(keys[strong], odds[strong])
    best, counts = np.zeros(len(labels)), np.ones(len(labels))
    found = []
    for row, data, offsets in runs:
        words = words_of(data, offsets)
        text, _, _, score = passages(words, tokens)
        np.maximum.at(best, row + text, score)
        counts[row : row + len(words.counts)] = words.counts
        found.append((row + text, score))
    clean = (labels == 0) & (best > 0)
    scale = 1 / max(0.5, best[clean].mean()) if clean.any() else 1.0  # segments of clean texts fall off exponentially
    others = labels == 0
    rate = (clean.sum() + 1) / (counts[others].sum() + 1000)
    by_chance, usual = strongest_by_chance(best[others], counts[others]), float(np.median(counts[others])) if others.any() else 1.0
    known = evidence(len(labels), counts, *(np.concatenate(x) for x in zip(*found)), scale, rate, by_chance, usual) if found else np.zeros(0)
    slope, start = 2.0, -3.0
    for _ in range(50):  # logistic regression on one input, by Newton's method with a weak prior
        chance = 1 / (1 + np.exp(-(slope * known + start)))
        gradient = np.array([((chance - labels) * known).sum() + 0.1 * (slope - 2), (chance - labels).sum() + 0.1 * (start + 3)])
        w = chance * (1 - chance)
        bend = np.array([[(w * known * known).sum() + 0.1, (w * known).sum()], [(w * known).sum(), w.sum() + 0.1]])
        slope, start = np.array([slope, start]) - np.clip(np.linalg.solve(bend, gradient), -1, 1)
    return pickle.dumps((keys[strong], odds[strong], scale, rate, by_chance, usual, float(slope), float(start)))


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Chance that each whole text is toxic, with its passages: doc_id, score, passages.

    ``labels`` has doc_id and label.  Passages are (first_word, last_word, score).  Null texts
    count as empty and get a score; repeated rows are scored each.
    """
    ship_package()
    model = spark.sparkContext.broadcast(learn(spark, docs, labels, SAMPLE, fit))  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, *law, slope, start = pickle.loads(model.value)
        tokens = TokenScores(keys, weights)
        for batch in batches:
            for row, data, offsets in text_runs(batch["text"]):
                words = words_of(data, offsets)
                text, first, last, score = passages(words, tokens)
                n = len(words.counts)
                chance = 1 / (1 + np.exp(-(slope * evidence(n, words.counts, text, score, *law) + start)))
                found = pa.StructArray.from_arrays([pa.array(first), pa.array(last), pa.array(score)], ["first_word", "last_word", "score"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), found)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, n), pa.array(chance), lists], ["doc_id", "score", "passages"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, passages array<struct<first_word: long, last_word: long, score: double>>")


def text_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; predicted toxic from 0.5 on."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(spark, read_table(spark, base_dir, "documents").withColumn("n_chars", F.col("n_chars").cast("long")), labels)
    return scored.select("doc_id", (~learning_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("passages").alias("n_passages"))
