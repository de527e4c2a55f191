"""Near-duplicate documents by MinHash with tensored banding, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.components import components
from pulsekit.llm.words import mix, text_runs, words_of
from pulsekit.plans.outputs import stage
from pulsekit.session import ship_package
from pulsekit.sources.tables import read_table

#: Two collections of so many bands.  Each pair of bands, one from each, keys a table: 49 tables of
#: four minima from 28 minima, where separate tables would take 196.  Sets with a similarity of 0.8
#: share a table with a probability of 0.998, of 0.85 with 0.9998.
BANDS, PER_BAND = 7, 2
#: Documents that may be linked are compared in one place, up to so many; larger groups in pairs of blocks.
BLOCK = 1024
#: A signature splits the range of shingle hashes into so many bins and keeps, for each, whether a
#: shingle lies there and one bit of the lowest one.  Its estimate of a similarity of 0.8 errs by 0.03.
BINS = 512
#: Candidates with a lower estimate aren't linked: 0.8 is eight standard errors away.  Whatever is linked
#: to a document at ``CLOSE`` or more to another is at least 0.65 like that other one, so it's found there.
NEAR, CLOSE = 0.55, 0.9
#: Factors that tell a word's place in a shingle.
_PLACES = [pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(1, 65)]
SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, tables array<long>, signature array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one shingle."""
    words = words_of(data, offsets)
    h, n = words.hashes, len(words.hashes)
    rolled = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size):
        rolled += h[k : n - size + 1 + k] * np.uint64(_PLACES[k])
    rolled = mix(rolled, 2)
    sets = []
    for first, end in zip(words.firsts[:-1].tolist(), words.firsts[1:].tolist()):
        if end - first >= size:
            found = np.sort(rolled[first : end - size + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            sets.append(mix(np.array([(end - first + sum(int(x) * _PLACES[k] for k, x in enumerate(h[first:end]))) % (1 << 64)], np.uint64), 3) if end > first else h[:0])
    return sets


def table_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each nonempty set: a key for every table, and two checksums of the whole set."""
    joined, firsts = np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    odd = np.random.default_rng(11).integers(0, 1 << 62, (2 * BANDS * PER_BAND, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    lowest = np.stack([np.minimum.reduceat((joined ^ a) * b, firsts) for a, b in odd])
    bands = mix(lowest[::2] + lowest[1::2] * np.uint64(3), 4)
    tables = [mix(bands[i] + bands[BANDS + j] * np.uint64(5), i * BANDS + j) for i in range(BANDS) for j in range(BANDS)]
    return np.stack(tables, axis=1), np.add.reduceat(mix(joined, 5), firsts), np.add.reduceat(mix(joined, 6), firsts)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each nonempty sorted set: its bins with a shingle, then one bit of the lowest shingle in each."""
    joined, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = owner * BINS + (joined >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    lowest = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    flags = np.zeros((2, len(sets) * BINS), bool)
    flags[0, place[lowest]] = True
    flags[1, place[lowest]] = joined[lowest] & np.uint64(1)
    return np.packbits(flags.reshape(2, len(sets), BINS).transpose(1, 0, 2).reshape(len(sets), 2 * BINS), axis=1).view(np.int64)


def estimate(a: Column, b: Column) -> Column:
    """Jaccard similarity by signatures: bins with different shingles still agree in half of their bits."""
    half = BINS // 64
    count = lambda part: sum((F.bit_count(part(k)) for k in range(half)), F.lit(0))
    both = lambda k: a[k].bitwiseAND(b[k])
    same = count(lambda k: both(k).bitwiseAND(F.bitwise_not(a[half + k].bitwiseXOR(b[half + k]))))
    return (2 * same - count(both)) / count(lambda k: a[k].bitwiseOR(b[k]))


def alike(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The smallest id that each document reaches over estimates of at least ``NEAR``."""
    filled, odd = np.split(marks.view(np.uint64), 2, axis=1)
    links = np.empty((len(ids), len(ids)), bool)
    for k in range(len(ids)):
        both = filled & filled[k]
        same = np.bitwise_count(both & ~(odd ^ odd[k])).sum(axis=1, dtype=np.int64)
        links[k] = 2 * same - np.bitwise_count(both).sum(axis=1) >= NEAR * np.bitwise_count(filled | filled[k]).sum(axis=1)
    return reachable(ids, links)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Set size, checksums, table keys and signature of every document; a text without words has no keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch["text"]):
                sets = shingle_sets(data, offsets, size)
                counts = np.array([len(s) for s in sets])
                full, sums, keys = np.flatnonzero(counts), np.zeros((2, len(sets)), np.uint64), np.zeros((0, BANDS * BANDS), np.uint64)
                marks = np.zeros((0, BINS // 32), np.int64)
                if len(full):
                    keys, sums[0, full], sums[1, full] = table_keys([sets[i] for i in full])
                    marks = signatures([sets[i] for i in full])
                ends = np.r_[0, np.cumsum(counts > 0)]
                lists = [pa.ListArray.from_arrays(pa.array((ends * x.shape[1]).astype(np.int32)), pa.array(x.ravel().view(np.int64))) for x in (keys, marks)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(sets)), pa.array(counts), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)), *lists],
                                                 ["doc_id", "n_shingles", "set_low", "set_high", "tables", "signature"])

    return docs.select("doc_id", "text").mapInArrow(run, SKETCH)


def reachable(ids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """The smallest id that each one reaches over a symmetric matrix of links."""
    np.fill_diagonal(links, True)
    reach = ids.copy()
    while True:  # every round takes the smallest id a step further
        lower = np.where(links, reach[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lower == reach).all():
            return reach
        reach = lower


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that each document reaches by links, all pairs compared at once.

    Shingles of one document alone can't be shared, so only the others enter the product of
    the incidence matrix with itself, some columns at a time.
    """
    counts = np.array([len(s) for s in sets], np.int64)
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), counts)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[place]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(column, kind="stable")
    order = order[column[order] >= 0]
    width = 4096
    for low in range(0, int((times > 1).sum()), width):
        a, b = np.searchsorted(column[order], (low, low + width))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[owner[order[a:b]], column[order[a:b]] - low] = 1
        shared += matrix @ matrix.T
    return reachable(ids, 100 * shared >= percent * (counts[:, None] + counts[None, :] - shared))


def compare_groups(table: pa.Table, compare: Callable[[pa.Table], Callable[[int, int], np.ndarray]]) -> pa.Table:
    """``compare(table)(first, end)`` of every crowd in a table, as links (a, b)."""
    table = table.sort_by([("crowd", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    crowd, reach = table["crowd"].to_numpy(), compare(table)
    borders = np.flatnonzero(np.r_[True, crowd[1:] != crowd[:-1], True])
    return pa.table({"a": table["doc_id"].to_numpy(), "b": np.concatenate([reach(a, b) for a, b in zip(borders[:-1], borders[1:])])})


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent``: one row per document.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept
    (whether that is the document itself).  Equal sets are one from the start.  The others meet
    in tables, where signatures tell which of them may be linked; only these are compared on whole
    sets, so texts that share no more than a footer stay apart however many they are.  Texts
    without words are linked with nothing, nor are rows without a doc_id, which stay.
    """
    ship_package()
    sketches = stage(spark, sketch(docs, size), "near_duplicates", "sketches")
    known = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = stage(spark, known.groupBy("set_low", "set_high").agg(F.min("doc_id").alias("first")), "near_duplicates", "firsts")
    keyed = known.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", F.explode("tables").alias("key"))
    lowest = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    met = stage(spark, keyed.join(lowest, "key").where("doc_id <> low").select("key", F.col("doc_id").alias("a"), F.col("low").alias("b")), "near_duplicates", "met")
    links = components(spark, confirm(spark, docs, components(spark, candidates(spark, known, met)), size, percent))
    joined = sketches.join(firsts, ["set_low", "set_high"], "left")
    joined = joined.withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")))
    joined = joined.join(links.withColumnRenamed("id", "first"), "first", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def id_counts(docs: DataFrame) -> DataFrame:
    """How many rows ``n`` each doc_id has."""
    return docs.groupBy("doc_id").agg(F.count("*").alias("n"))


def once_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of each doc_id, that with the lowest hash of its text; rows without a doc_id stay.

    ``docs`` itself if no doc_id is repeated.
    """
    if id_counts(docs).where("n > 1 AND doc_id IS NOT NULL").isEmpty():
        return docs
    name = "row" + "_" * max(map(len, docs.columns), default=0)  # no column of docs is called so
    numbered = stage(spark, docs.withColumn(name, F.monotonically_increasing_id()), "once_each")
    order = F.struct(F.xxhash64("text"), F.col(name).alias("row"))
    repeated = numbered.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(order)["row"].alias(name + "first"), F.count("*").alias("n"))
    repeated = stage(spark, repeated.where("n > 1").drop("n"), "once_each", "repeated")  # Spark sees its size and picks the join
    rows = numbered.join(repeated, "doc_id", "left")
    return rows.where(F.col(name + "first").isNull() | (F.col(name) == F.col(name + "first"))).select(*docs.columns)


def candidates(spark: SparkSession, known: DataFrame, met: DataFrame) -> DataFrame:
    """Pairs (a, b) that may be linked, among documents that met the lowest one of a table's ``key``.

    Each is first compared with that lowest one.  Those close to it need no more, as all that is
    linked to them is found there too; the others of a key are compared with each other.
    """
    marks = known.select("doc_id", "signature")
    pairs = met.select("a", "b").distinct().join(marks.toDF("a", "mark_a").hint("merge"), "a").join(marks.toDF("b", "mark_b").hint("merge"), "b")
    pairs = stage(spark, pairs.select("a", "b", estimate(F.col("mark_a"), F.col("mark_b")).alias("likeness")), "near_duplicates", "pairs")
    apart = met.join(pairs.where(F.col("likeness") < CLOSE), ["a", "b"]).select(F.col("a").alias("id"), F.col("key").alias("component"))
    cells = in_cells(spark, stage(spark, apart, "near_duplicates", "apart"))

    def compare(table: pa.Table) -> pa.Table:
        def reach(table: pa.Table) -> Callable[[int, int], np.ndarray]:
            ids, marks = table["doc_id"].to_numpy(), table["signature"].chunk(0).flatten().to_numpy().reshape(-1, BINS // 32)
            return lambda a, b: alike(ids[a:b], marks[a:b])
        return compare_groups(table, reach)

    others = cells.join(marks.hint("merge"), "doc_id").groupBy("place", "large", "i", "j").applyInArrow(compare, "a long, b long")
    return pairs.where(F.col("likeness") >= NEAR).select("a", "b").unionByName(others.where("a <> b"))


def in_cells(spark: SparkSession, crowds: DataFrame) -> DataFrame:
    """Where the documents of each crowd (id, component) are compared: small crowds share places, blocks of large ones meet in pairs."""
    sizes = crowds.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    places = max(1, crowds.count() // BLOCK)
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = crowds.join(sizes, "component").withColumn("own", own).withColumn("other", other).select(
        F.col("id").alias("doc_id"), F.col("component").alias("crowd"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(places))).otherwise(F.col("component")).alias("place"),
        (F.col("blocks") > 1).alias("large"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return stage(spark, cells, "near_duplicates", "cells")


def confirm(spark: SparkSession, docs: DataFrame, crowds: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) among documents of one crowd, as each one's smallest reachable id."""
    cells = in_cells(spark, stage(spark, crowds, "near_duplicates", "crowds"))

    def compare(table: pa.Table) -> pa.Table:
        def reach(table: pa.Table) -> Callable[[int, int], np.ndarray]:
            ids = table["doc_id"].to_numpy()
            sets = [s for _, data, offsets in text_runs(table["text"].chunk(0)) for s in shingle_sets(data, offsets, size)]
            return lambda a, b: linked(ids[a:b], sets[a:b], percent)
        return compare_groups(table, reach)

    texts = docs.select("doc_id", "text").join(cells.hint("merge"), "doc_id")  # cells grow with the corpus: never broadcast them
    return texts.groupBy("place", "large", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group, by shingles of four words."""
    return near_duplicates(spark, read_table(spark, base_dir, "documents"), size=4)
