"""Score texts by a smoothed bigram model that runs as a weighted backoff automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.words import mix, text_runs, words_of
from pulsekit.plans.outputs import stage
from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

#: Texts are counted and scored in blocks of about this many bytes.
BLOCK_BYTES = 4 << 20
#: Weight of the word model inside the bigram model, as a number of sightings.
PRIOR = 200.0
#: The walk takes texts in pieces of so many tokens, all pieces side by side.
PIECE = 256
END = np.uint64(0x5851F42D4C957F2D)
ROOT = -1


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each, and where each text begins."""
    parts, counts = [], [np.zeros(1, np.int64)]
    for _, data, offsets in text_runs(texts):
        words = words_of(data, offsets)
        parts.append(np.insert(words.hashes, words.firsts[1:], END))
        counts.append(words.counts + 1)
    return np.concatenate(parts or [np.zeros(0, np.uint64)]), np.cumsum(np.concatenate(counts))


class Grams:
    """The distinct words and word pairs of a block, sorted by hash, and where each occurs."""

    def __init__(self, texts: pa.Array):
        self.tokens, self.firsts = tokens_of(texts)
        self.words, self.word_at = np.unique(self.tokens, return_inverse=True)
        later = np.ones(len(self.tokens), bool)
        later[self.firsts[:-1]] = False
        self.later = np.flatnonzero(later)
        pairs = mix(self.tokens[self.later - 1] * np.uint64(3) + self.tokens[self.later], 7)
        self.pairs, self.pair_first, self.pair_at = np.unique(pairs, return_index=True, return_inverse=True)

    def both(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words, self.pairs


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Sorted keys fall into sorted shards."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _planes(keys: np.ndarray) -> bytes:
    """Gaps between sorted keys, byte by byte, so that the high zero bytes compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _keys(planes: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


class BackoffAutomaton:
    """States are the root and the known words; arcs are the known pairs.

    Where a state has no arc for a word, its failure arc leads to the root at the cost of the
    state's backoff weight; the root has an arc for every word, known or not.
    """

    def __init__(self, grams: Grams, word_counts: np.ndarray, pair_counts: np.ndarray, total: int, distinct: int):
        word_chance = (word_counts + 1) / (total + distinct + 1)
        self.root_arcs = np.log10(word_chance)
        self.known = word_counts > 0
        self.failure = np.log10(PRIOR / (word_counts + PRIOR))
        at = grams.later[grams.pair_first]
        state, word = grams.word_at[at - 1], grams.word_at[at]
        seen = np.flatnonzero(pair_counts)
        state, word, count = state[seen], word[seen], pair_counts[seen]
        weight = np.log10((count + PRIOR * word_chance[word]) / (word_counts[state] + PRIOR))
        keys = state * len(word_counts) + word
        order = np.argsort(keys)
        self.arcs, self.weights = np.r_[keys[order], np.iinfo(np.int64).max], np.r_[weight[order], 0.0]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state: the next states and the log-probabilities."""
        wanted = np.where(state == ROOT, -1, state * len(self.known) + word)
        place = np.searchsorted(self.arcs, wanted)
        failed = np.where(state == ROOT, 0.0, self.failure[state]) + self.root_arcs[word]
        return np.where(self.known[word], word, ROOT), np.where(self.arcs[place] == wanted, self.weights[place], failed)

    def walk(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Log-probability of each text, read once from left to right.

        Long texts are cut into pieces that run side by side.  A state depends on the last
        word alone, so a piece starts in the state that the word before it leads to.
        """
        lengths = np.diff(firsts)
        pieces = -(-lengths // PIECE)
        text = np.repeat(np.arange(len(lengths)), pieces)
        start = firsts[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(PIECE, firsts[text + 1] - start)
        order = np.argsort(-length, kind="stable")
        text, start, length = text[order], start[order], length[order]
        before = words[start - 1]
        state = np.where((start > firsts[text]) & self.known[before], before, ROOT)
        sums = np.zeros(len(text))
        for k in range(int(length.max(initial=0))):
            live = int(np.searchsorted(-length, -k))
            state[:live], weight = self.step(state[:live], words[start[:live] + k])
            sums[:live] += weight
        return np.bincount(text, sums, len(lengths))


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of every whole text under a model of the rows where ``learn`` holds.

    Words are lower-cased runs of other than white space; an end token closes each text, so a
    null or empty text is one token.  A pair's probability is its count plus ``PRIOR`` times
    the word's own probability, over the first word's count plus ``PRIOR``.  Each block of
    texts asks for the corpus counts of just the words and pairs that it holds, so neither the
    driver nor a task ever holds the whole model.  Returns doc_id, learnt, n_tokens, n_known,
    train_tokens, base_score (words alone) and score.
    """
    ship_package()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    shards = max(1, blocks // 4)
    rows = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learnt"), F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(blocks)).alias("block"))

    def ask(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        grams = Grams(table["text"].chunk(0))
        learnt = np.repeat(table["learnt"].to_numpy(), np.diff(grams.firsts))
        out = []
        for order, (keys, at, own) in enumerate(((grams.words, grams.word_at, learnt), (grams.pairs, grams.pair_at, learnt[grams.later]))):
            counts = np.bincount(at[own], minlength=len(keys)).astype(np.uint32)
            borders = np.searchsorted(shard_of(keys, shards), np.arange(shards + 1))
            out += [(table["block"][0].as_py(), order, s, _planes(keys[a:b]), counts[a:b].tobytes()) for s, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if b > a]
        return pa.table(dict(zip(("block", "order", "shard", "keys", "counts"), map(list, zip(*out)))))

    def total(table: pa.Table) -> pa.Table:
        keys = [_keys(x.as_py()) for x in table["keys"]]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]]), len(distinct)).astype(np.int64)
        ends = np.cumsum([len(k) for k in keys])
        first = np.arange(len(keys)) == 0
        return pa.table({"block": table["block"], "order": table["order"], "shard": table["shard"],
                         "counts": [sums[place[end - len(k) : end]].tobytes() for k, end in zip(keys, ends)],
                         "tokens": np.where(first, sums.sum(), 0), "distinct": np.where(first, (sums > 0).sum(), 0)})

    asked = rows.groupBy("block").applyInArrow(ask, "block long, order long, shard long, keys binary, counts binary")
    told = asked.groupBy("order", "shard").applyInArrow(total, "block long, order long, shard long, counts binary, tokens long, distinct long")
    told = stage(spark, told, "language_model", "counts")
    tokens, distinct = told.where("order = 0").agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        grams = Grams(table["text"].chunk(0) if len(table) else pa.array([], pa.string()))
        counts = counts.sort_by([("order", "ascending"), ("shard", "ascending")])
        found = np.frombuffer(b"".join(x.as_py() for x in counts["counts"]), np.int64)
        words, pairs = found[: len(grams.words)], found[len(grams.words) :]
        automaton = BackoffAutomaton(grams, words, pairs, tokens, distinct)
        add = lambda values: np.add.reduceat(values[grams.word_at], grams.firsts[:-1])
        return pa.table({"doc_id": table["doc_id"], "learnt": table["learnt"], "n_tokens": np.diff(grams.firsts), "n_known": add((words > 0).astype(np.int64)),
                         "train_tokens": np.full(len(table), tokens), "base_score": add(automaton.root_arcs), "score": automaton.walk(grams.word_at, grams.firsts)})

    return rows.groupBy("block").cogroup(told.select("block", "order", "shard", "counts").groupBy("block")).applyInArrow(
        score, "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability; one in seven is held out of the counts."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(spark, read_table(spark, base_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
