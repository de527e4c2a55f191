"""Pack token sequences of documents into context windows of several lengths."""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

#: Distinct words whose ids a task remembers; past it the memory starts afresh, which changes no result.
REMEMBERED = 500_000
#: Rests of documents that a task holds to choose from while it fills windows.
WAITING = 1024
#: Tokens in one training step; all windows of a step have the same length.
STEP_TOKENS = 32_768
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, tier int, "
          "step_group long")


class WordTokenizer:
    """A byte-level BPE that encodes each distinct word once.

    Its split rule never joins characters across a single space or line end that stands
    between other characters, so a text may be encoded word by word there.  Texts with other
    white space are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.spaced: dict[str, bytes | None] = {}
        self.bare: dict[str, bytes | None] = {}
        (self.line_end,) = self._encode(["\n"])
        (mark,) = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0]  # how the vocabulary writes a space
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[number for token, number in vocabulary.items() if token.startswith(mark)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, known: dict[str, bytes | None], words: set[str]) -> list[str]:
        """The words that aren't known yet; those beside other white space get no ids of their own."""
        if len(known) > REMEMBERED:
            known.clear()
        new = words.difference(known)
        known.update(dict.fromkeys(new))
        return [word for word in new if word and word == word.strip()]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [[line.split(" ") for line in text.split("\n")] for text in texts]
        bare = self._learn(self.bare, {line[0] for lines in split for line in lines})
        self.bare.update(zip(bare, self._encode(bare)))
        if spaced := self._learn(self.spaced, set().union(*[line[1:] for lines in split for line in lines])):
            # One text of all new words: a word's first id alone begins with the space before it.
            (ids,) = self._encode([" " + " ".join(spaced)])
            firsts = (4 * np.flatnonzero(self.opens_word[np.frombuffer(ids, "<u4")])).tolist()
            self.spaced.update(zip(spaced, [ids[a:b] for a, b in zip(firsts, [*firsts[1:], len(ids)])], strict=True))
        bare_ids, spaced_ids = self.bare.__getitem__, self.spaced.__getitem__
        for text, lines in zip(texts, split):
            try:
                yield self.line_end.join([bare_ids(line[0]) + b"".join(map(spaced_ids, line[1:])) for line in lines])
            except TypeError:  # a None: white space beside a space or a line end
                yield self._encode([text])[0]


class WindowPacker:
    """Fills windows of the tiers' lengths in one pass over a task's documents.

    Whole windows of the longest tier are cut off first.  The rest of a document waits in the
    shortest tier that holds it.  Windows open with the longest waiting rest; their gaps are
    filled by the longest shorter rests that fit, and at last by a rest cut to fit, so only a
    task's last window can stay short.
    """

    def __init__(self, task: int, tiers: tuple[int, ...]):
        self.task, self.tiers = task << 32, sorted(tiers)
        self.waiting: list[tuple[int, int, tuple]] = []
        self.arrived = self.sequences = 0
        self.windows = dict.fromkeys(self.tiers, 0)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, longest = len(ids) // 4, self.tiers[-1]
        for start in range(0, n - longest + 1, longest):
            self._emit(longest, [(doc_id, start, n, ids[4 * start : 4 * (start + longest)])])
        if rest := n % longest:
            self._wait((doc_id, n - rest, n, ids[4 * (n - rest) :]))
        while len(self.waiting) > WAITING:
            self._fill()

    def finish(self) -> None:
        while self.waiting:
            self._fill()

    def _wait(self, piece: tuple) -> None:
        self.arrived += 1
        insort(self.waiting, (len(piece[3]) // 4, self.arrived, piece))

    def _fill(self) -> None:
        length, _, piece = self.waiting.pop()
        tier = next(t for t in self.tiers if t >= length)
        pieces, gap = [piece], tier - length
        while gap and self.waiting:
            at = bisect_right(self.waiting, (gap, self.arrived + 1)) - 1
            if at >= 0:
                length, _, piece = self.waiting.pop(at)
            else:
                _, _, (doc_id, start, n, ids) = self.waiting.pop(0)
                length, piece = gap, (doc_id, start, n, ids[: 4 * gap])
                self._wait((doc_id, start + gap, n, ids[4 * gap :]))
            pieces.append(piece)
            gap -= length
        self._emit(tier, pieces)

    def _emit(self, tier: int, pieces: list[tuple]) -> None:
        step = self.task | self.tiers.index(tier) << 28 | self.windows[tier] // max(1, STEP_TOKENS // tier)
        offset = 0
        for doc_id, start, n, ids in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, n, ids, self.task | self.sequences, offset, tier, step))
            offset += len(ids) // 4
        self.sequences += 1
        self.windows[tier] += 1

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[]] * 9
        self.rows = []
        types = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, tiers: tuple[int, ...] = (256, 512, 1024)) -> DataFrame:
    """Cut and pack every document: one row per piece, with its ids and its place in a sequence.

    A document is the ids of its whole text, then ``end_id``; a null text is empty.  Each id
    lies in one piece.  Tiers are powers of two, and sequences as long as a tier need no
    padding; each task may leave one shorter.  Tasks pack what they read, so nothing is
    shuffled and a lost task gives the same rows again.  ``step_group`` names windows of one
    length that make up a training step.  Repeated rows are packed each; no rows, no pieces.
    """

    ship_package()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = WordTokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        packer = WindowPacker(TaskContext.get().partitionId(), tiers)
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = [text or "" for text in part["text"].to_pylist()]
                for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(texts)):
                    packer.add(doc_id, ids + end)
                yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def digest(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
                         "tier", "step_group")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 1024 tokens."""
    return digest(pack_documents(read_table(spark, base_dir, "documents"), default_tokenizer()))
