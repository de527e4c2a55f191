"""Phrases whose words belong together, counted once per distinct chunk of text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.plans.outputs import stage
from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

#: Longest phrase, in words.
LONGEST = 4
#: About one word in so many ends a chunk.
CHUNK_WORDS = 32
#: Chunks, or different windows, that a task holds before it passes them on.
ROWS = 100_000
_PIECE = re.compile(rb"[.,;:!?\x0A-\x0D]+")
_WORD = re.compile(rb"[^\x20\x09]+")
BIG = "decimal(38,0)"


def chunks(text: bytes) -> Iterator[bytes]:
    """Chunks of a text: its words joined by spaces, then a tab and up to three words of the next chunk.

    Pieces between punctuation are cut after words that their own content picks, so equal
    passages fall into equal chunks wherever they stand.  The words after the tab end phrases
    that start in the chunk; phrases that start with them belong to the next chunk.
    """
    for piece in _PIECE.split(text.lower()):  # bytes: lower() changes A-Z alone
        words, start = _WORD.findall(piece), 0
        for place, word in enumerate(words, 1):
            if place == len(words) or (place - start >= LONGEST and crc32(word) % CHUNK_WORDS == 0):
                yield b" ".join(words[start:place]) + b"\t" + b" ".join(words[place : place + LONGEST - 1])
                start = place


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks per language with their number of occurrences: lang, chunk, times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, found = [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                for chunk in chunks(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    langs.append(lang)
                    found.append(chunk)
                if len(found) >= ROWS:
                    yield _batch(lang=langs, chunk=found)
                    langs, found = [], []
            yield _batch(lang=langs, chunk=found)

    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(run, "lang string, chunk string")
    return pieces.groupBy("lang", "chunk").agg(F.count("*").alias("times"))


def _batch(**columns: list) -> pa.RecordBatch:
    arrays = [pa.array(values, pa.int64() if name == "times" else pa.string()) for name, values in columns.items()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


def windows_of(dictionary: DataFrame) -> DataFrame:
    """How often four words follow one another: window, times.

    A window is one string, its words and the language between tabs, which no word holds; at the
    end of a piece the third and fourth word may be empty.  Equal windows of a task are added up.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            for lang, chunk, times in zip(*(column.to_pylist() for column in batch.columns)):
                own, following = chunk.split("\t")
                words = own.split(" ")
                starts = len(words) if following else len(words) - 1
                words += [*(following.split(" ") if following else ()), "", ""]
                for one, two, three, four in zip(words[:starts], words[1:], words[2:], words[3:] + [""]):
                    window = f"{one}\t{two}\t{three}\t{four}\t{lang}"
                    counts[window] = counts.get(window, 0) + times
                if len(counts) >= ROWS:
                    yield in_order(counts)
                    counts = {}
        yield in_order(counts)

    def in_order(counts: dict[str, int]) -> pa.RecordBatch:  # neighbours share their first words, so the shuffle compresses better
        found = sorted(counts)
        return _batch(window=found, times=list(map(counts.get, found)))

    return dictionary.select("lang", "chunk", "times").mapInArrow(run, "window string, times long")


def phrase_counts(dictionary: DataFrame, least: int) -> DataFrame:
    """Every phrase of up to four words that occurs ``least`` times or more: lang, phrase, words, f.

    A phrase occurs as often as windows begin with it.  Windows meet by their first two words, so
    one shuffle serves phrases of two, three and four words, and rare pairs drop out before
    their longer phrases are counted.
    """
    single = dictionary.select("lang", F.explode(F.split(F.substring_index("chunk", "\t", 1), " ")).alias("phrase"), "times")
    single = single.groupBy("lang", "phrase").agg(F.sum("times").alias("f")).where(F.col("f") >= least)
    pair, parts = F.substring_index("window", "\t", 2), F.split("window", "\t", LONGEST + 1)
    windows = windows_of(dictionary).repartition(pair).select("times", "window", pair.alias("pair"))
    within = lambda *keys: F.sum("times").over(Window.partitionBy("pair", *keys))
    windows = windows.withColumn("all", within()).where(F.col("all") >= least).drop("all")  # of all languages
    windows = windows.select("times", "pair", parts[LONGEST].alias("lang"), parts[2].alias("third"), parts[3].alias("fourth"))
    windows = windows.withColumn("f2", within("lang")).withColumn("f3", within("lang", "third")).withColumn("f4", within("lang", "third", "fourth"))
    phrase = lambda words, *parts: F.struct(F.when(F.col(parts[-1]) != "", F.translate(F.concat_ws(" ", *parts), "\t", " ")).alias("phrase"),
                                            F.lit(words).alias("words"), F.col(f"f{words}").alias("f"))
    found = windows.select("lang", F.inline(F.array(phrase(2, "pair"), phrase(3, "pair", "third"), phrase(4, "pair", "third", "fourth"))))
    found = found.where(F.col("phrase").isNotNull() & (F.col("f") >= least)).distinct()
    return found.unionByName(single.withColumn("words", F.lit(1)))


def _part(first: Column | int, length: Column | int) -> Column:
    """``length`` words of the phrase from word ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """Each language's phrases of two to four words that most exceed what their parts would give.

    A phrase that occurs ``a`` times is cut where 2,000,000 * a / (l + r) is lowest, l and r being the
    counts of its two parts; that is its score.  Phrases found ``least`` times take part, unless
    a longer one of them holds theirs and occurs at least ``percent`` as often.  Null languages count as
    ``und``, null texts as empty; repeated rows count each; an empty table gives no rows.
    Returns the first ``top`` of each language: lang, rank, phrase, a, l, r, n (words in all), score.
    """
    ship_package()
    dictionary = stage(spark, chunk_dictionary(docs), "collocations", "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.size(F.split(F.substring_index("chunk", "\t", 1), " ")) * F.col("times")).alias("n"))
    counts = stage(spark, phrase_counts(dictionary, least), "collocations", "phrases")
    phrases = counts.where("words > 1")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("words") - length + 1), lambda first: _part(first, length)))))
    covers = phrases.where("words > 2").select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    open_phrases = phrases.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.lit(100).cast(BIG) * F.col("longer") < F.lit(percent).cast(BIG) * F.col("f")))

    cuts = open_phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left_part", _part(1, F.col("k"))).withColumn("right_part", _part(F.col("k") + 1, F.col("words") - F.col("k")))
    for side, name in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("CAST((CAST(2000000 AS DECIMAL(20,0)) * a) DIV (CAST(l AS DECIMAL(20,0)) + r) AS BIGINT)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases that belong together in each language of the documents table."""
    return collocations(spark, read_table(spark, base_dir, "documents"))
