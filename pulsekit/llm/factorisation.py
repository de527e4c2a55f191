"""Text quality by a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.labelled import learn, learning_fold
from pulsekit.llm.words import Words, text_runs, words_of
from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

BUCKETS, FACTORS = 1 << 15, 6
#: Labelled texts that the model learns from at most.
SAMPLE = 8000
ROUNDS, BATCH, RATE, DECAY = 12, 128, 0.02, 1e-4
_KINDS = np.zeros((6, 256), np.float32)
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"#*$%&<>@^~=+_/\\{}[]", b"!|", b"\n")):
    _KINDS[_kind, list(_chars)] = 1
N_STATS = len(_KINDS) + 6


def statistics(words: Words, n_chars: np.ndarray) -> np.ndarray:
    """Structure of each text: shares of kinds of characters, word lengths, repeats and sizes."""
    n, size = words.counts, np.diff(words.offsets)
    total = lambda values, at: np.diff(np.r_[0.0, np.cumsum(values, dtype=np.float64)][at])
    kinds = [total(kind[words.data], words.offsets) / (size + 1) for kind in _KINDS]
    same = np.zeros(len(words.hashes))
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    length = words.ends - words.starts
    per_word = [total(x, words.firsts) / (n + 1) for x in (same, length, length <= 3, length > 12)]
    return np.stack([*kinds, *per_word, np.log1p(n), np.log1p(n_chars)], axis=1).astype(np.float32)


def features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word buckets of all texts, the text of each, and its value (each text's squares sum to 1)."""
    found = np.unique(words.texts * BUCKETS + (words.hashes >> np.uint64(49)).astype(np.int64))
    text, bucket = found // BUCKETS, found % BUCKETS
    return text, bucket, (1 / np.sqrt(np.maximum(1, np.bincount(text, minlength=len(words.counts)))))[text].astype(np.float32)


class FactorisationMachine:
    """Weights w and factors v: sum w x + half of sum over factors of ((sum v x)^2 - sum v^2 x^2)."""

    def __init__(self, parameters: np.ndarray, centre: np.ndarray, spread: np.ndarray):
        self.parameters, self.centre, self.spread = parameters, centre, spread

    def inputs(self, text: np.ndarray, bucket: np.ndarray, value: np.ndarray, stats: np.ndarray):
        """Word buckets and scaled statistics as one sparse matrix, ordered by text; a constant comes last."""
        scaled = np.c_[np.clip((stats - self.centre) / self.spread, -4, 4) / 2, np.ones(len(stats))].astype(np.float32)
        rows, columns = np.indices(scaled.shape)
        text, column, value = np.r_[text, rows.ravel()], np.r_[bucket, BUCKETS + columns.ravel()], np.r_[value, scaled.ravel()]
        order = np.argsort(text, kind="stable")
        return text[order], column[order], value[order]

    def margins(self, text: np.ndarray, column: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text in time linear in its features, and its sums of v x."""
        weighted = self.parameters[column] * value[:, None]
        firsts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        sums = np.add.reduceat(weighted, firsts)
        squares = np.add.reduceat((weighted[:, 1:] ** 2).sum(axis=1), firsts)
        return sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]

    def dump(self) -> bytes:
        return b"".join(x.astype("<f4").tobytes() for x in (self.centre, self.spread, self.parameters))

    @classmethod
    def load(cls, model: bytes) -> FactorisationMachine:
        values = np.frombuffer(model, "<f4")
        return cls(values[2 * N_STATS :].reshape(-1, FACTORS + 1), values[:N_STATS], values[N_STATS : 2 * N_STATS])


def _runs(text: pa.Array, n_chars: pa.Array):
    n_chars = np.maximum(0, pc.fill_null(n_chars, 0).to_numpy(zero_copy_only=False))
    for row, data, offsets in text_runs(text):
        words = words_of(data, offsets)
        yield features(words), statistics(words, n_chars[row : row + len(words.counts)])


def fit(sample: pa.Table) -> bytes:
    """Learn by stochastic gradient steps with a step size per parameter."""
    rng = np.random.default_rng(3)
    parameters = np.c_[np.zeros(BUCKETS + N_STATS + 1), rng.normal(0, 0.05, (BUCKETS + N_STATS + 1, FACTORS))].astype(np.float32)
    if not len(sample):
        return FactorisationMachine(parameters, np.zeros(N_STATS), np.ones(N_STATS)).dump()
    found, stats, row = [], [], 0
    for (text, bucket, value), stat in _runs(sample["text"].chunk(0), sample["n_chars"].chunk(0)):
        found.append((text + row, bucket, value))
        stats.append(stat)
        row += len(stat)
    stats = np.concatenate(stats)
    machine = FactorisationMachine(parameters, stats.mean(axis=0), stats.std(axis=0) + 1e-3)
    text, column, value = machine.inputs(*map(np.concatenate, zip(*found)), stats)
    firsts = np.searchsorted(text, np.arange(row + 1))
    labels, gained = sample["label"].to_numpy().astype(np.float32), np.full_like(parameters, 1e-6)
    for _ in range(ROUNDS):
        order = rng.permutation(row)
        for at in range(0, row, BATCH):
            some = order[at : at + BATCH]
            own = np.concatenate([np.arange(firsts[i], firsts[i + 1]) for i in some])
            place = np.repeat(np.arange(len(some)), firsts[some + 1] - firsts[some])
            c, x = column[own], value[own][:, None]
            margin, sums = machine.margins(place, c, value[own])
            slope = ((1 / (1 + np.exp(-margin)) - labels[some]) / len(some))[place, None]
            steps = slope * x * np.c_[np.ones(len(c)), sums[place] - parameters[c, 1:] * x]
            touched, at_touched = np.unique(c, return_inverse=True)
            gradient = np.stack([np.bincount(at_touched, s, len(touched)) for s in steps.T], axis=1) + DECAY * parameters[touched] / len(some)
            gained[touched] += gradient**2
            parameters[touched] -= RATE * gradient / np.sqrt(gained[touched])
    return machine.dump()


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Chance that each whole text is of good quality: doc_id and score, 0 to 1.

    ``labels`` has doc_id and label, for the texts of ``labelled`` (default: ``docs``).  Words, structure and n_chars are the inputs, nothing else.
    Null texts count as empty and get a score too; repeated rows are scored each.
    """
    ship_package()
    model = spark.sparkContext.broadcast(learn(spark, docs if labelled is None else labelled, labels, SAMPLE, fit))  # of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorisationMachine.load(model.value)
        for batch in batches:
            scores = [1 / (1 + np.exp(-machine.margins(*machine.inputs(*words, stats))[0].astype(np.float64))) for words, stats in _runs(batch["text"], batch["n_chars"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    return docs.select("doc_id", "text", F.col("n_chars").cast("long").alias("n_chars")).mapInArrow(run, "doc_id long, score double")


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; predicted good from 0.3 on."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(spark, read_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", (~learning_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
